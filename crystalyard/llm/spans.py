"""SQL builders for locating and replacing text spans, for scans that avoid Python UDFs.

The expressions read the text from a variable named ``body``. Offsets are zero-based code points, and end
offsets are exclusive. All run in near-linear time in the text length, regardless of the number of matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

from crystalyard.functions.sql_text import let, literal


def regex_matches_sql(pattern: str, context: int = 0) -> str:
    """Return SQL for the matches as ``(found, end)``. Spark exposes no offsets, so they are summed from lengths.

    With ``context``, each match also has up to that many characters ``before`` and ``after`` it, stopping at adjacent matches.
    """
    context_fields = (
        f", right(gaps[k], {context}) AS before, left(gaps[k + 1], {context}) AS after"
        if context
        else ""
    )
    matches_sql = let(
        gaps=f"split(body, {literal(pattern)})",
        strides="transform(matched, (found, k) -> length(gaps[k]) + length(found))",
        ends=prefix_scan_sql("strides", "try_add"),
        result=f"transform(matched, (found, k) -> struct(found AS found, ends[k] AS end{context_fields}))",
    )
    return let(
        matched=f"regexp_extract_all(body, {literal(pattern)}, 0)",
        result=f"if(size(matched) = 0, array(), {matches_sql})",
    )


def prefix_scan_sql(values: str, combine: str) -> str:
    """Return SQL for a ``combine`` prefix scan of a non-empty array of counts. Doubling gives O(n log n), not O(n^2)."""
    previous_sql = "coalesce(get(so_far, k - shiftleft(1, level)), 0)"
    return f"""aggregate(sequence(0, int(log2(size({values})))), {values},
        (so_far, level) -> transform(so_far, (value, k) -> {combine}(value, {previous_sql})))"""


def replace_spans_sql(replacements: str) -> str:
    """Return SQL that applies a non-empty array of ``(start, end, mask)``. Overlapping spans use the first mask."""

    # UTF-32 is fixed-width, so slicing needs no scan from the start. The byte-order mark preserves a leading U+FEFF.
    def substring_sql(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    segment_sql = f"concat({substring_sql('reached[k]', 'cut.start')}, cut.mask)"
    return let(
        wide="encode(body, 'UTF-32')",
        cuts=f"sort_array({replacements})",
        reached=f"array_prepend({prefix_scan_sql('cuts.end', 'greatest')}, 0)",
        parts=f"transform(cuts, (cut, k) -> if(cut.start >= reached[k], {segment_sql}, ''))",
        result=f"concat_ws('', parts, {substring_sql('reached[size(cuts)]', 'length(body)')})",
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
