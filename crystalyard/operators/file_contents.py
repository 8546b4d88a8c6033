"""What stored structure files and XY exports say, read within each row by native expressions.

No text makes these raise: whatever cannot be read is null or is skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import cos, expr, radians, sqrt, when

from crystalyard.functions.sql_text import let, literal, evaluate_once

LENGTH_COLUMNS = ("length_a", "length_b", "length_c")
ANGLE_COLUMNS = ("angle_alpha", "angle_beta", "angle_gamma")

_BLANK = r"[\x20\t\x0B\f\r]"
_DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]++)?"
# Lines end at a line feed and nowhere else.
_LINE_START = rf"(?dm)^{_BLANK}*+"
_MEASUREMENT_PATTERN = literal(rf"\A({_DECIMAL})(?:\([0-9]++\))?\z")
_XY_POINT_PATTERN = literal(
    rf"{_LINE_START}({_DECIMAL})(?:{_BLANK}*+,{_BLANK}*+|{_BLANK}++)({_DECIMAL}){_BLANK}*+$"
)
_WHITESPACE = literal(" \t\x0b\f\r")


def structure_fields(structures: DataFrame, key: str = "id") -> DataFrame:
    """From the ``text`` of each CIF: its formula, space group, unit cell, cell volume and number of atom sites.

    Uncertainties such as ``5.43(2)`` are dropped. A cell that is incomplete or impossible has no volume.
    """
    cell = (
        f"try_cast(regexp_extract({_tag_value_sql(f'_cell_{name}')}, {_MEASUREMENT_PATTERN}, 1) AS DOUBLE) AS {name}"
        for name in (*LENGTH_COLUMNS, *ANGLE_COLUMNS)
    )
    fields = f"""struct(
        {_tag_value_sql('_chemical_formula_structural')} AS structured_formula,
        {_tag_value_sql('_space_group_name_H-M_alt')} AS space_group, {', '.join(cell)}, {_site_count_sql()} AS n_sites)"""
    alpha, beta, gamma = (cos(radians(angle)) for angle in ANGLE_COLUMNS)
    skew = 1 - alpha * alpha - beta * beta - gamma * gamma + 2 * alpha * beta * gamma
    volume = when(skew >= 0, expr(" * ".join(LENGTH_COLUMNS)) * sqrt(skew))
    parsed = structures.select(key, evaluate_once(expr(fields)).alias("fields"))
    return parsed.select(key, "fields.*").withColumn("cell_volume", volume)


def peak_lists(exports: DataFrame, key: str = "id") -> DataFrame:
    """From the ``text`` of each XY export: its ``n_points``, and its ``peaks`` as ``(x, intensity)``, strongest first.

    A peak is a level stretch of positive intensity with a lower point on either side, given by its
    first point. Peaks of equal intensity keep the order of the file.
    """
    summary = let(
        points=f"""zip_with(regexp_extract_all(text, {_XY_POINT_PATTERN}, 1), regexp_extract_all(text, {_XY_POINT_PATTERN}, 2),
            (x, y) -> struct(double(x) AS x, double(y) AS y))""",
        levels="filter(points, (point, k) -> NOT point.y <=> get(points, k - 1).y)",
        tops="filter(levels, (top, k) -> top.y > 0 AND top.y > get(levels, k - 1).y AND top.y > get(levels, k + 1).y)",
        ranked="sort_array(transform(tops, (top, k) -> struct(-top.y AS fall, k AS place, top.x AS x)))",
        result="""struct(size(points) AS n_points,
            transform(ranked, peak -> struct(peak.x AS x, -peak.fall AS intensity)) AS peaks)""",
    )
    return exports.select(key, evaluate_once(expr(summary)).alias("summary")).select(
        key, "summary.*"
    )


def explode_peaks(lists: DataFrame) -> DataFrame:
    """One row per peak of ``peak_lists``, with its intensity also in percent of the strongest."""
    peaks = lists.selectExpr(
        "id",
        "get(peaks, 0).intensity AS strongest",
        "posexplode(peaks) AS (place, peak)",
    )
    return peaks.selectExpr(
        "id",
        "place + 1 AS peak_no",
        "peak.*",
        "100 * peak.intensity / strongest AS relative_intensity",
    )


def _tag_value_sql(tag: str) -> str:
    """The rest of the first line that starts with the tag, without quotes; null if it is missing or a placeholder."""
    line = literal(rf"(?i){_LINE_START}{re.escape(tag)}(?!\S)(.*)")
    return let(
        rest=f"btrim(regexp_extract(text, {line}, 1), {_WHITESPACE})",
        bare="""if(rest LIKE '"%"' OR rest LIKE '\\'%\\'', substr(rest, 2, length(rest) - 2), rest)""",
        result="if(bare IN ('', '?', '.'), NULL, bare)",
    )


def _site_count_sql() -> str:
    """Each line becomes one letter for its role, and the rows of the site loop are then a pattern over these."""
    first_words = literal(rf"{_LINE_START}([^\s#]\S*+)")
    roles = f"""transform(regexp_extract_all(lower(text), {first_words}, 1), word -> CASE
        WHEN word = '_atom_site_label' THEN 'S'
        WHEN startswith(word, '_') THEN 'T'
        WHEN word = 'loop_' THEN 'L'
        WHEN left(word, 5) IN ('loop_', 'data_') THEN 'B'
        ELSE 'r'
    END)"""
    return f"length(regexp_extract(concat_ws('', {roles}), 'LT*+S[ST]*+(r*+)', 1))"
