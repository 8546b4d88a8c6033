"""Evaluate document quality rules into a bitmask ledger, using native Spark expressions.

Texts are scanned once. The ledger stores their metrics and one failure bit per rule, so evaluating another
policy, or the effect of dropping a rule, queries a small table instead of rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from crystalyard.functions.sql_text import let, literal, evaluate_once
from crystalyard.llm.corpus import CLEAN_TEXT_SQL, wrap_in_struct
from crystalyard.sources import files
from crystalyard.sources.workspace import Workspace

# Maps each rule to its SQL failure condition. A rule's position determines its bit in stored
# ledgers, so new rules must be appended at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letterless_words > 40 * n_words",
    "shouting": "100 * n_shouted_words > 30 * n_words",
    "stuttering": "100 * n_stuttered_words > 30 * n_words",
    "unfinished_lines": "100 * n_unfinished_lines > 50 * n_lines",
}

REPEAT_WINDOW = 5

_ASCII_WHITESPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityPolicy:
    """A named set of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass the policy."""
        return col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
PROSE_ONLY_POLICY = QualityPolicy(
    "prose-1", (*STANDARD_POLICY.rules, "unfinished_lines")
)
POLICIES = {
    policy.version: policy
    for policy in (BASE_POLICY, STANDARD_POLICY, PROSE_ONLY_POLICY)
}


class LedgerStore:
    """Stores a corpus's ``ledger`` and ``ablations`` tables. Only ``record`` reads the documents."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._output = Workspace(spark, folder)

    def record(self, documents: DataFrame) -> None:
        """Save the ``build_rule_ledger`` output and the ablations for all ``POLICIES``, replacing earlier snapshots."""
        ledger = self._output.snapshots("ledger").save(build_rule_ledger(documents))
        self._output.snapshots("ablations").save(ablations(ledger))

    def load(self, table: str) -> DataFrame:
        """Load the latest snapshot of the ``ledger`` or ``ablations`` table."""
        if (folder := self._output.snapshots(table).versions.last()) is None:
            raise FileNotFoundError(
                f"no {table} has been recorded in {self._output.folder}"
            )
        return self._output.spark.read.parquet(files.verbatim(folder))

    def verdicts(self, policy: QualityPolicy) -> DataFrame:
        """Return the ledger with the ``policy`` version and a ``kept`` flag computed from the stored bitmask."""
        return self.load("ledger").withColumns(
            {"policy": lit(policy.version), "kept": policy.keeps()}
        )


def build_rule_ledger(
    documents: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per document with the ``carry`` columns, all metrics and the ``failed_rules`` bitmask.

    Words are delimited by ASCII whitespace, and blank lines are not counted. Null or empty text has all
    metrics at zero and fails only ``too_short``. Texts are never truncated and each row is evaluated
    independently, so duplicate input rows produce duplicate ledger rows. A metric exactly at a rule's
    threshold passes. If a ``carry`` column has the same name as a ledger column, the ledger column replaces it.
    Other columns are ignored, and empty input produces an empty ledger.
    """
    metrics = wrap_in_struct(documents, measured=_quality_metrics())
    reserved_names = {*metrics.schema["measured"].dataType.names, "failed_rules"}
    passthrough_cols = (
        col("row")[name].alias(name) for name in carry if name not in reserved_names
    )
    return _with_failed_rules(metrics.select(*passthrough_cols, "measured.*"))


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, with all columns unchanged."""
    ledger = _with_failed_rules(
        wrap_in_struct(documents, measured=_quality_metrics()).select(
            "row", "measured.*"
        )
    )
    return ledger.filter(policy.keeps()).select("row.*")


def ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = (*POLICIES.values(),)
) -> DataFrame:
    """Compute the impact of each rule in each policy, using only the ``failed_rules`` bitmask.

    ``n_kept`` documents pass the policy, ``n_failed`` fail the rule and ``n_regained`` would pass only if it
    were dropped. ``always_failed`` is the bitwise AND over all documents that fail the rule; any other bit
    set there identifies a rule that makes this one redundant. It is null if no document fails the rule.
    """
    policy_rules = [
        struct(
            *map(
                lit,
                (policy.version, rule, policy.mask, QualityPolicy(rule, (rule,)).mask),
            )
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        ledger.groupBy("failed_rules")
        .agg(F.count("*").alias("n"))
        .select(
            "*",
            inline(array(*policy_rules)).alias(
                "policy", "rule", "policy_mask", "rule_bit"
            ),
        )
        .groupBy("policy", "rule")
        .agg(
            expr("sum(if(failed_rules & policy_mask = 0, n, 0)) AS n_kept"),
            expr("sum(if(failed_rules & rule_bit != 0, n, 0)) AS n_failed"),
            expr("sum(if(failed_rules & policy_mask = rule_bit, n, 0)) AS n_regained"),
            expr(
                "bit_and(failed_rules) FILTER (WHERE failed_rules & rule_bit != 0) AS always_failed"
            ),
        )
    )


def _with_failed_rules(metrics: DataFrame) -> DataFrame:
    bits = (
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return metrics.withColumn("failed_rules", expr(" | ".join(bits)))


def _quality_metrics() -> Column:
    def count_matches_sql(pattern: str) -> str:
        return f"regexp_count(body, {literal(pattern)})"

    def count_words_sql(pattern: str) -> str:
        return count_matches_sql(
            f"(?<![^{_ASCII_WHITESPACE}]){pattern}(?![^{_ASCII_WHITESPACE}])"
        )

    line_end = f"right(btrim(line, {literal(whitespace)}), 2)"
    sentence_end = literal(r"""[.!?…。！？]["'”»)]?\z""")
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_matches_sql("[#*$%&|<>]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_unfinished_lines": f"size(filter(lines, line -> {line_end} NOT RLIKE {sentence_end}))",
        "n_repeat_words": f"if(size(words) > {REPEAT_WINDOW}, {_count_repeated_words_sql()}, 0)",
        "n_letterless_words": count_words_sql(rf"[^\p{{L}}{_ASCII_WHITESPACE}]++"),
        "n_shouted_words": count_words_sql(
            rf"\p{{Lu}}{{2}}[^\p{{Ll}}{_ASCII_WHITESPACE}]*+"
        ),
        "n_stuttered_words": "size(filter(words, (word, place) -> word = get(words, place - 1)))",
    }
    metrics_sql = let(
        body=CLEAN_TEXT_SQL,
        words=f"regexp_extract_all(body, {literal(f'[^{_ASCII_WHITESPACE}]+')}, 0)",
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {literal(f'[^{_ASCII_WHITESPACE}]')})",
        result=f"struct({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})",
    )
    return evaluate_once(expr(metrics_sql))


def _count_repeated_words_sql() -> str:
    """Build SQL that counts words in duplicate n-grams. Sorting makes duplicates adjacent; overlaps count once."""
    coverage_sql = let(
        ranked="sort_array(transform(phrases, (phrase, place) -> struct(phrase AS phrase, place AS place)))",
        repeated="filter(ranked, (one, k) -> one.phrase IN (get(ranked, k - 1).phrase, get(ranked, k + 1).phrase))",
        places="sort_array(repeated.place)",
        gains=f"transform(places, (place, k) -> least({REPEAT_WINDOW}, place - get(places, k - 1)))",
        result="aggregate(gains, 0, (total, gain) -> total + gain)",
    )
    ngram_sql = f"concat_ws(' ', {', '.join(f'words[place + {offset}]' for offset in range(REPEAT_WINDOW))})"
    return let(
        phrases=f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), place -> {ngram_sql})",
        result=f"if(size(array_distinct(phrases)) = size(phrases), 0, {coverage_sql})",
    )
