"""Default parameters and JSON overrides for powder-pattern requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crystalyard.functions.sql_text import literal, literals

# The service's default parameters, with values formatted exactly as they are sent.
IMAGE_DEFAULTS = {
    "width": "300",
    "height": "300",
    "radiation": "XRAY",
    "dispersion": "false",
    "lambda_val": "1.5418",
    "xmin": "0.1",
    "xmax": "60",
    "xstep": "0.1",
    "uparam": "0.05",
    "vparam": "-0.06",
    "wparam": "0.07",
    "plot": "THETA2",
    "color": "false",
    "intonly": "false",
    "indices": "false",
    "zzzparam": "0.55",
    "standardized": "true",
}
XY_DEFAULTS = {**IMAGE_DEFAULTS, "xzero": "0.0"}

# Maps override keys to request parameter names where the two differ.
REQUEST_PARAM_NAMES = {"lambda_val": "lambda"}

_BOOLEAN_KEYS = [
    key for key, value in XY_DEFAULTS.items() if value in ("true", "false")
]

_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+'
_NUMBER = r"-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_ONLY_JSON_TOKENS = literal(
    rf'\A[ \t\r\n]*+\{{(?:[ \t\r\n{{}}\[\]:,]|"{_STRING_BODY}"|{_NUMBER}|true|false|null)*+\z'
)
_STRING_OR_NUMBER = literal(f'"({_STRING_BODY})"|({_NUMBER})')


def parse_overrides(json_col: str) -> Column:
    """Parse a strict JSON object into ordered ``(key, value)`` pairs. Any other input yields no pairs.

    Spark's JSON parser accepts single quotes, ignores trailing content after the first value and
    reformats numbers. To avoid this, the tokens are validated first, the input must parse as exactly
    one array element, and numbers are quoted before parsing.
    """
    return expr(f"""IF(
        `{json_col}` RLIKE {_ONLY_JSON_TOKENS}
            AND json_array_length('[' || `{json_col}` || ']') = 1
            AND json_array_length('[' || `{json_col}` || ', 0]') = 2,
        map_entries(from_json(
            regexp_replace(`{json_col}`, {_STRING_OR_NUMBER}, '"$1$2"'), 'MAP<STRING, STRING>')),
        array())""")


def resolve_settings(kind_col: str, overrides_col: str) -> Column:
    """Merge parsed overrides into the kind's defaults, returning ``(param, setting)`` pairs sorted by name.

    For duplicate keys the last value is used. A JSON null keeps the default, and boolean values are lowercased.
    """
    override_value = f"try_element_at(filter(`{overrides_col}`, item -> item.key = preset.key), -1).value"
    return expr(
        f"""transform(
        IF(`{kind_col}` = 'image', {_defaults_sql(IMAGE_DEFAULTS)}, {_defaults_sql(XY_DEFAULTS)}),
        preset -> named_struct('param', preset.param, 'setting', coalesce(
            IF(preset.key IN ({literals(_BOOLEAN_KEYS)}), lower({override_value}), {override_value}), preset.setting)))"""
    )


def refused_key(kind_col: str, overrides_col: str) -> Column:
    """Return the smallest unknown override key of an image request, or null. XY exports ignore unknown keys."""
    unknown_keys = (
        f"array_except(`{overrides_col}`.key, array({literals(IMAGE_DEFAULTS)}))"
    )
    return expr(f"IF(`{kind_col}` = 'image', array_min({unknown_keys}), NULL)")


def _defaults_sql(defaults: Mapping[str, str]) -> str:
    rows = sorted(
        (REQUEST_PARAM_NAMES.get(key, key), key, value)
        for key, value in defaults.items()
    )
    structs = ", ".join(f"struct({literals(row)})" for row in rows)
    return f"CAST(array({structs}) AS ARRAY<STRUCT<param: STRING, key: STRING, setting: STRING>>)"
