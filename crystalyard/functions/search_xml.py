"""Expressions that extract ID lists from the XML bodies of search responses.

Spark's XML functions either fail the job on a malformed body or require the element's path. Responses
are often malformed and can nest ``idnums`` at any depth, so regular expressions are used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from crystalyard.functions.sql_text import let, literal

_NAME = r"(?:[^\s<>/:=\"'!?]++:)?idnums"
_OPENING = rf"<({_NAME})(?![^\s/>])"
_ATTRIBUTES = r"""(?:[^<>"'/]++|"[^"<]*+"|'[^'<]*+'|["']|/(?!>))*+"""
_PLAIN_TEXT = r"(?:[^<]++|<(?![\p{L}_/!?]))*+"

# Everything after the tag name is optional, so the first element matches even if it is unclosed.
# Group 2 is non-empty if the element is closed, and group 3 is its text.
_FIRST_IDNUMS = rf"{_OPENING}{_ATTRIBUTES}(/>|>({_PLAIN_TEXT})</\1\s*>)?"

# Token patterns for the lenient parser. Truncated markup matches through to the end of the body.
_COMMENT_CDATA_OR_PI = (
    r"(?s:<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)|<\?.*?(?:\?>|\z))"
)
_TAG_BODY = r"""(?:"[^"<]*+(?:"|\z)|'[^'<]*+(?:'|\z)|[^<>])*+"""
_TAG = rf"<(?:[/!\p{{L}}_]{_TAG_BODY})?+\z|<[/!\p{{L}}_]{_TAG_BODY}>"
_XML_TOKEN = rf"{_COMMENT_CDATA_OR_PI}|{_TAG}|[^<]++|<"
# Group 2 captures everything after the first idnums start tag outside comments and CDATA, unless it is self-closing.
_FROM_FIRST_IDNUMS = rf"\A(?:{_COMMENT_CDATA_OR_PI}|[^<]++|<(?!{_NAME}(?![^\s/>])))*+{_OPENING}{_ATTRIBUTES}>((?s:.*))"
_UNFINISHED_REFERENCE = r"&(?:#[0-9]*+|#x[0-9A-Fa-f]*+|[A-Za-z][A-Za-z0-9]*+)?\z"
_CHARACTER_REFERENCE = r"&#x[0-9A-Fa-f]++;|&#[0-9]++;"
_SPACE = r"\p{IsWhite_Space}"
# Unicode whitespace code points that are valid in XML.
_WHITESPACE_CODE_POINTS = (
    9,
    10,
    13,
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def idnums_text(body: Column | str) -> Column:
    """Extract the text of the first ``idnums`` element, or an empty string if it is missing or unclosed."""
    return regexp_extract(body, _FIRST_IDNUMS, 3)


def has_idnums(body: Column | str) -> Column:
    """Check whether the first ``idnums`` element exists and is closed. Never null."""
    return coalesce(regexp_extract(body, _FIRST_IDNUMS, 2) != "", lit(False))


def valid_tokens(text: Column | str) -> Column:
    """Split on ASCII whitespace and return the tokens that are entry IDs, preserving order and duplicates."""
    return regexp_extract_all(text, lit(r"(?<!\S)[0-9]++(?!\S)"), 0)


def rejected_tokens(text: Column | str) -> Column:
    """Return the tokens that ``valid_tokens`` excludes."""
    return regexp_extract_all(text, lit(r"(?<!\S)[0-9]*+\S++"), 0)


def extract_ids_lenient(body_col: str) -> Column:
    """Extract ``struct<ids, maybe_cut>`` from all text within the first ``idnums`` element, even if it is unclosed.

    Tags, comments and processing instructions are stripped, so ``<b>1</b>2`` yields the ID 12. Any end tag
    closes the innermost open element. ``maybe_cut`` is true if the body is truncated right after the last ID.
    """
    depth_delta = """CASE
        WHEN piece LIKE '</%>' THEN -1
        WHEN piece LIKE '<%>' AND piece NOT LIKE ALL ('<!%', '<?%', '%/>') THEN 1
        ELSE 0
    END"""
    trimmed_token = f"regexp_replace(piece, {literal(_UNFINISHED_REFERENCE)}, '')"
    token_text = f"""CASE
        WHEN startswith(piece, '<![CDATA[') THEN substr(piece, 10, length(piece) - IF(endswith(piece, ']]>'), 12, 9))
        WHEN startswith(piece, '<') THEN IF(piece = '<' AND k < size(pieces) - 1, piece, '')
        WHEN contains(piece, '&') THEN {_decode_character_references(f"IF(k < size(pieces) - 1, piece, {trimmed_token})")}
        ELSE piece
    END"""
    after_start_tag = f"regexp_extract(`{body_col}`, {literal(_FROM_FIRST_IDNUMS)}, 2)"
    digits_pattern = rf"(?<![^{_SPACE}])[0-9]++"
    id_pattern = literal(rf"{digits_pattern}(?![^{_SPACE}])")
    trailing_id_pattern = literal(rf"{digits_pattern}\z")
    return expr(
        let(
            pieces=f"regexp_extract_all({after_start_tag}, {literal(_XML_TOKEN)}, 0)",
            walk=f"""aggregate(pieces, struct(1 AS depth, 0 AS n), (so_far, piece) ->
                IF(so_far.depth > 0, struct(so_far.depth + {depth_delta} AS depth, so_far.n + 1 AS n), so_far))""",
            inside=f"array_join(transform(slice(pieces, 1, walk.n), (piece, k) -> {token_text}), '')",
            result=f"""struct(regexp_extract_all(inside, {id_pattern}, 0) AS ids,
                walk.depth > 0 AND inside RLIKE {trailing_id_pattern} AS maybe_cut)""",
        )
    )


def _decode_character_references(text_sql: str) -> str:
    """Build SQL that decodes references to digits and whitespace, the only ones that can form an ID or separator."""
    digits = "regexp_extract(part, '^&#x?0*([0-9A-Fa-f]{1,7});$', 1)"
    decoded_part = let(
        code=f"try_cast(IF(startswith(part, '&#x'), conv({digits}, 16, 10), {digits}) AS INT)",
        result=f"IF(code >= 48 AND code <= 57, char(code), IF(code IN {_WHITESPACE_CODE_POINTS}, ' ', part))",
    )
    parts = f"regexp_extract_all({text_sql}, {literal(f'{_CHARACTER_REFERENCE}|[^&]++|&')}, 0)"
    return f"array_join(transform({parts}, part -> {decoded_part}), '')"
