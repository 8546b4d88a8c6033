"""Detect and mask personal data (PII) by pattern bootstrapping, using native Spark expressions.

Email addresses, IP addresses, card numbers and international phone numbers are detected by regex and
serve as *seeds*. The words around a seed form context *patterns*, such as ``call me _``. Patterns and the
identifiers they match form a bipartite graph that is scored iteratively: a pattern's confidence reflects how
well its identifiers agree on a kind, and reliable patterns promote their other identifiers, which then support
further patterns. See Agichtein and Gravano, "Snowball" (2000). This finds PII that the seed regexes miss, such
as local phone numbers or ``name [at] host [dot] org``.

Texts are scanned once. Edges are deduplicated by pattern and identifier, so duplicate texts or a footer on
every page count as a single observation. Only the few hot keys are collected to the driver, for salting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
)

from crystalyard.functions.sql_text import let, literal, literals, evaluate_once
from crystalyard.llm import spans
from crystalyard.llm.corpus import SKEW_THRESHOLD_ROWS, CLEAN_TEXT_SQL
from crystalyard.operators.skew import salted_lookup
from crystalyard.session import checkpoint_to_parquet

_DIGITS = "regexp_replace(hit.found, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, k) -> int(digit) * (1 + k % 2)),
    0, (total, term) -> total + term % 10 + int(term > 9))"""
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Regex and SQL validation check for each seed kind. Quantifiers are possessive, and matching starts only at the
# beginning of a run or the end of the previous match, to avoid quadratic backtracking and stack overflows.
_SEED_PATTERNS = {
    "email": (
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(hit.found, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        f"if(length({_DIGITS}) <= 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) IN (8, 9, 10, 11, 12, 13, 14, 15)",
    ),
}
KINDS = tuple(_SEED_PATTERNS)

# Candidate identifiers: an obfuscated email, six or more optionally grouped digits, or a code with a digit or an @.
_OBFUSCATED_AT = r"[\[(]at[\])]"
_OBFUSCATED_EMAIL = rf"[\w.%+-]++\x20?{_OBFUSCATED_AT}\x20?[\w-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[\w-]++)++"
_CODE_TAIL = r"\w*+(?:[.:@-]{1,2}+\w++)*+"
_NUMBER = rf"[+(]?[0-9](?:[\x20()./-]{{0,2}}+[0-9]){{5,}}+{_CODE_TAIL}"
_CODE = rf"(?=[\w@][\w@.:-]{{4}}[.:@-]{{0,2}}\w)[A-Za-z_.-]*+[0-9@]{_CODE_TAIL}"
_CANDIDATE = rf"(?<![\w\p{{L}}@.%+-])(?:{_OBFUSCATED_EMAIL}|{_NUMBER}|{_CODE})"
_PREFILTER_PATTERN = rf"[0-9@]|{_OBFUSCATED_AT}"

_CONTEXT_CHARS = 64
_WORD = r"(\p{L}*+)"
_BREAK = r"[^\p{L}\p{N}]{0,4}+"
_TWO_WORDS = literal(rf"\A{_BREAK}{_WORD}{_BREAK}{_WORD}")


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring parameters and thresholds for pattern bootstrapping.

    A pattern's confidence is the belief mass of the top kind among its distinct identifiers, divided by the sum
    of the mass of all kinds, ``unknown_weight`` per unlabelled identifier, and ``doubt``, a smoothing term that
    suppresses patterns with only a few chance matches. A pattern is trusted once it reaches ``min_confidence``.
    Its identifiers then get a belief of its confidence times ``decay``, which limits semantic drift.
    Bootstrapping stops after ``iterations`` rounds, or as soon as a round adds no pattern.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    doubt: float = 3.0
    decay: float = 0.95
    iterations: int = 4


def find_personal_data(
    documents: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    patterns: DataFrame | None = None,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, an array of ``(kind, start, end, pattern, confidence)``.

    Seeds come first, ordered by ``KINDS`` and then by start. They have a null pattern and confidence 1, and seeds
    of different kinds may overlap. Discovered spans follow, ordered by start, and never overlap another span. Ties
    between patterns go to the later kind, then the later pattern. Offsets are zero-based code points, and ``end``
    is exclusive. Null and empty texts have no spans, and long texts are not truncated. Every row is returned,
    including duplicates and null IDs. Other columns are ignored, and empty input produces no rows.

    Passing ``patterns`` from ``learn_patterns`` skips learning and trusts only those patterns. This lets you learn
    on a full corpus, review the result, and apply it to batches too small to learn from. Pattern rows with a null,
    a kind outside ``KINDS`` or a confidence below ``min_confidence`` are ignored, and duplicates have no effect.
    """
    return _with_spans(
        _scan_mentions(documents, struct("doc_id")), settings, patterns
    ).select("row.*", "spans")


def mask_personal_data(
    documents: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    patterns: DataFrame | None = None,
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask. All rows are preserved, including duplicates. Texts without spans
    (including null and empty texts) are unchanged, as are all other columns, regardless of their names.
    """
    mask = "upper('[' || span.kind || ']')"
    replacements = f"transform(spans, span -> struct(span.start AS start, span.end AS end, {mask} AS mask))"
    masked = expr(
        f"if(size(spans) = 0, string(text), {let(body=CLEAN_TEXT_SQL, result=spans.replace_spans_sql(replacements))})"
    )
    annotated = _with_spans(
        _scan_mentions(documents, struct("*")), settings, patterns
    ).withColumn("text", col("row.text"))
    return annotated.select(col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )


def learn_patterns(
    documents: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return trusted patterns for review: ``pattern``, ``kind``, ``confidence``, ``n_identifiers`` and ``iteration``.

    An underscore marks the identifier's position. Null, empty and duplicate rows are handled as in ``find_personal_data``.
    """
    trusted = _bootstrap_patterns(_scan_mentions(documents, struct("doc_id")), settings)
    return trusted.withColumn("kind", expr(_kind_name("kind")))


def _scan_mentions(documents: DataFrame, row: Column) -> DataFrame:
    """Return each ``row`` with a ``row_id`` and the ``mentions`` in its text, checkpointed to keep the IDs stable."""
    mentions = let(
        body=CLEAN_TEXT_SQL,
        result=f"if(body RLIKE {literal(_PREFILTER_PATTERN)}, {_mentions_sql()}, array())",
    )
    scanned = documents.select(
        row.alias("row"), evaluate_once(expr(mentions)).alias("mentions")
    )
    return checkpoint_to_parquet(
        scanned.withColumn("row_id", monotonically_increasing_id())
    )


def _mentions_sql() -> str:
    """Build SQL that extracts the seeds in ``body``, plus non-overlapping candidates with a null ``kind``."""

    def to_mentions_sql(hits: str, kind: str) -> str:
        return f"""transform({hits}, hit -> struct(hit.end - length(hit.found) AS start, hit.end AS end,
            int({kind}) AS kind, xxhash64(lower(hit.found)) AS identifier, {_context_patterns_sql()} AS patterns))"""

    mention_arrays = [
        to_mentions_sql(
            f"filter({spans.regex_matches_sql(regex, _CONTEXT_CHARS)}, hit -> {check})",
            str(kind_index),
        )
        for kind_index, (regex, check) in enumerate(_SEED_PATTERNS.values())
    ]
    mention_arrays.append(
        to_mentions_sql(spans.regex_matches_sql(_CANDIDATE, _CONTEXT_CHARS), "NULL")
    )
    overlaps = (
        "get(reached, k - 1) > mention.start OR get(sorted, k + 1).start < mention.end"
    )
    filtered = let(
        reached=spans.prefix_scan_sql("sorted.end", "greatest"),
        result=f"filter(sorted, (mention, k) -> mention.kind IS NOT NULL OR ({overlaps}) IS NOT TRUE)",
    )
    return let(
        sorted=f"sort_array(concat({', '.join(mention_arrays)}))",
        result=f"if(size(sorted) = 0, sorted, {filtered})",
    )


def _context_patterns_sql() -> str:
    """Build SQL for the context patterns of a ``hit``: one or two words before, one on each side, and two after."""

    def extract_word_sql(context: str, group: int) -> str:
        return f"nullif(regexp_extract({context}, {_TWO_WORDS}, {group}), '')"

    before = [
        f"lower(reverse({extract_word_sql('reverse(hit.before)', group)}))"
        for group in (2, 1)
    ]
    after = [f"lower({extract_word_sql('hit.after', group)})" for group in (1, 2)]
    windows = ", ".join(
        f"slice(words, {start}, {size})"
        for start, size in ((2, 2), (1, 3), (2, 3), (3, 3))
    )
    return let(
        words=f"array({', '.join([*before, literal('_'), *after])})",
        result=f"""transform(filter(array({windows}), part -> forall(part, word -> word IS NOT NULL)),
            part -> array_join(part, ' '))""",
    )


def _explode_patterns(scanned: DataFrame) -> DataFrame:
    mentions = scanned.selectExpr("row_id", "inline(mentions)")
    return mentions.withColumn("pattern", explode("patterns")).drop("patterns")


def _bootstrap_patterns(scanned: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Learn the trusted patterns. Confidence is frozen when a pattern is first trusted, to prevent self-reinforcement."""
    edges = checkpoint_to_parquet(
        _explode_patterns(scanned)
        .groupBy("pattern", "identifier")
        .agg(F.min("kind").alias("kind"))
    )
    seeds = edges.filter("kind IS NOT NULL")
    unlabelled = edges.filter("kind IS NULL").drop("kind")
    trusted = checkpoint_to_parquet(
        _select_reliable_patterns(
            edges.withColumn("belief", lit(1.0)), settings, iteration=1
        )
    )
    new_patterns = trusted
    for iteration in range(2, settings.iterations + 1):
        if new_patterns.isEmpty():
            break
        promoted = (
            salted_lookup(
                unlabelled, trusted, ["pattern"], "inner", SKEW_THRESHOLD_ROWS
            )
            .groupBy("identifier")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select(
                "identifier",
                "best.kind",
                (col("best.confidence") * settings.decay).alias("belief"),
            )
        )
        propagated = salted_lookup(
            unlabelled, promoted, ["identifier"], "left", SKEW_THRESHOLD_ROWS
        )
        scored = _select_reliable_patterns(
            propagated.unionByName(seeds.withColumn("belief", lit(1.0))),
            settings,
            iteration,
        )
        new_patterns = checkpoint_to_parquet(
            scored.join(trusted, "pattern", "left_anti")
        )
        trusted = trusted.union(new_patterns)
    return trusted


def _select_reliable_patterns(
    edges: DataFrame, settings: BootstrapConfig, iteration: int
) -> DataFrame:
    """Score patterns from each edge's ``belief`` and nullable ``kind``, keeping those that reach ``min_confidence``."""
    # Decimal sums are order-independent, so results are deterministic for patterns right at the threshold.
    masses = [
        f"double(sum(if(kind = {kind}, CAST(belief AS DECIMAL(8, 7)), 0)))"
        for kind in range(len(KINDS))
    ]
    total_mass = aggregate("masses", lit(0.0), lambda acc, mass: acc + mass)
    confidence = try_divide(
        array_max("masses"),
        total_mass
        + settings.unknown_weight * (col("n_identifiers") - total_mass)
        + settings.doubt,
    )
    kind = expr("int(array_position(masses, array_max(masses))) - 1 AS kind")
    return (
        edges.groupBy("pattern")
        .agg(
            F.array(*map(expr, masses)).alias("masses"),
            count("*").alias("n_identifiers"),
        )
        .select(
            "pattern",
            kind,
            confidence.alias("confidence"),
            "n_identifiers",
            lit(iteration).alias("iteration"),
        )
        .filter(col("confidence") >= settings.min_confidence)
    )


def _normalize_patterns(patterns: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Convert caller-supplied patterns to the ``_bootstrap_patterns`` format, dropping invalid or low-confidence rows."""
    kind = f"int(array_position(array({literals(KINDS)}), kind)) - 1 AS kind"
    encoded = patterns.selectExpr(
        "pattern", kind, "double(confidence) AS confidence"
    ).dropna()
    return encoded.filter(
        (col("kind") >= 0) & (col("confidence") >= settings.min_confidence)
    )


def _with_spans(
    scanned: DataFrame, settings: BootstrapConfig, patterns: DataFrame | None
) -> DataFrame:
    """Return each ``row`` with its ``spans``. Only rows that contain a candidate are shuffled."""
    trusted = (
        _bootstrap_patterns(scanned, settings)
        if patterns is None
        else _normalize_patterns(patterns, settings)
    )
    candidates = (
        _explode_patterns(scanned)
        .filter("kind IS NULL")
        .select("row_id", "start", "end", "pattern")
    )
    discovered = (
        salted_lookup(candidates, trusted, ["pattern"], "inner", SKEW_THRESHOLD_ROWS)
        .groupBy("row_id", "start", "end")
        .agg(F.max(struct("confidence", "kind", "pattern")).alias("best"))
        .groupBy("row_id")
        .agg(expr("sort_array(collect_list(struct(start, end, best.*))) AS discovered"))
    )
    has_candidate = expr("exists(mentions.kind, kind -> kind IS NULL)")
    joined = scanned.filter(has_candidate).join(discovered, "row_id", "left")

    def to_spans_sql(array: str, pattern: str, confidence: str) -> str:
        return f"""transform({array}, span -> struct({_kind_name('span.kind')} AS kind,
            span.start AS start, span.end AS end, {pattern} AS pattern, {confidence} AS confidence))"""

    seeds = """sort_array(transform(filter(mentions, mention -> mention.kind IS NOT NULL),
        seed -> struct(seed.kind AS kind, seed.start AS start, seed.end AS end)))"""
    span_arrays = to_spans_sql(seeds, "string(NULL)", "1D"), to_spans_sql(
        "coalesce(discovered, array())", "span.pattern", "span.confidence"
    )
    all_rows = joined.unionByName(
        scanned.filter(~has_candidate), allowMissingColumns=True
    )
    return all_rows.selectExpr("row", f"concat({', '.join(span_arrays)}) AS spans")


def _kind_name(kind_index: str) -> str:
    return f"array({literals(KINDS)})[{kind_index}]"
