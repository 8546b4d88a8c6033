"""Detect and mask credentials using native Spark expressions.

Three regex patterns detect secrets with known formats. Two first-order character Markov models detect the
rest: one is trained on random strings and the other on ordinary identifiers. A long token is classified as
a secret if its log-likelihood ratio favours the random model by at least a set threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    regexp_extract_all,
    xxhash64,
)

from crystalyard.functions.sql_text import let, literal, literals, evaluate_once
from crystalyard.llm.corpus import CLEAN_TEXT_SQL, bounded_sample
from crystalyard.llm.spans import regex_matches_sql, replace_spans_sql

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"

_CHARACTER_CLASSES = (ascii_uppercase, ascii_lowercase, digits, "+/_-")
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[a-zA-Z0-9+/_-]"
# Matches from the end of the host up to the query string. URL paths often contain random names that are not secrets.
_URL_PATH = r"""(?:\.[a-z]{2,12}+|://[\w.:\[\]-]++)/[^\s?#"'<>]*+"""

# Common source code words, so that a corpus with little prose still yields ordinary identifiers.
_CODE_WORDS = """abstract account adapter application array async attribute buffer builder cache callback check class
client column config connection context controller count create database default delete document download element
error event exception execute factory field file filter format function get global group handler header helper
image import index input interface item job json key layout length library list load logger manager map max message
method model module name network node number object option output package page parser path policy process project
provider proxy public query queue reader record request response result row schema search server service session set
size source start status storage stream string system table target task test text thread time type update upload user
value version view widget window worker writer zone"""


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each transition between two ASCII codes.

    A token of at least ``min_length`` characters is a secret if its log ratios sum to at least ``min_ratio``.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_ratio: float = 8.0

    def ratio(self, token_sql: str) -> str:
        """Return SQL for the log-likelihood ratio of an expression that evaluates to ASCII text."""
        ratios_literal = literal(
            ",".join(f"{ratio:.4g}" for ratio in self.log_ratios.flat)
        )
        lookup_sql = f"cast(split({ratios_literal}, ',') AS array<double>)"
        return let(
            codes=f"transform(split({token_sql}, ''), letter -> ascii(letter))",
            steps=f"transform(codes, (code, k) -> coalesce({lookup_sql}[get(codes, k - 1) * 128 + code], 0D))",
            result="aggregate(steps, 0D, (total, step) -> total + step)",
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.25
) -> RandomnessModel:
    """Fit both Markov models on the ``sample`` and ``is_random`` columns, skipping rows with a null.

    Each model is interpolated, with weight ``smoothing``, with a coarser chain over character classes
    (uppercase, lowercase, digits and symbols), so that unseen words still score as words. Transitions from or
    to a character outside the token alphabet are neutral, and a transition to the next ASCII code, as in
    "abcdef", never counts as random. Only the transition counts are collected to the driver,
    and their size is bounded by the alphabet.
    """
    bigrams = regexp_extract_all("sample", lit(f"(?=({_TOKEN_CHARACTER}{{2}}))"), 1)
    bigrams_df = samples.dropna(subset="is_random").select(
        "is_random", explode(bigrams).alias("step")
    )
    counts = np.ones((2, len(_ALPHABET), len(_ALPHABET))) / len(_ALPHABET)
    for is_random, (prev_char, next_char), n in (
        bigrams_df.groupBy("is_random", "step").count().collect()
    ):
        counts[
            int(is_random), _ALPHABET.index(prev_char), _ALPHABET.index(next_char)
        ] += n
    classes = np.repeat(
        np.arange(len(_CHARACTER_CLASSES)), list(map(len, _CHARACTER_CLASSES))
    )
    class_mean = (classes[:, None] == classes) / np.bincount(classes)[classes]
    char_probs, class_probs = (
        table / table.sum(axis=2, keepdims=True)
        for table in (counts, class_mean @ counts @ class_mean)
    )
    identifier_log_probs, random_log_probs = np.log(
        (1 - smoothing) * char_probs + smoothing * class_probs
    )
    codes = list(_ALPHABET.encode())
    log_ratios = np.zeros((128, 128))
    log_ratios[np.ix_(codes, codes)] = random_log_probs - identifier_log_probs
    is_consecutive = np.eye(128, k=1, dtype=bool)
    return RandomnessModel(np.where(is_consecutive, log_ratios.clip(max=0), log_ratios))


def generate_training_samples(
    documents: DataFrame, max_documents: int = 300, n_random: int = 2000
) -> DataFrame:
    """Generate synthetic training samples for a corpus that has no labelled data.

    Ordinary identifiers are built by joining words in common naming styles. The words come from source code and
    from the texts of up to ``max_documents`` document IDs, so the model covers the corpus's languages. Random
    strings are ``n_random`` digests in each of the encodings commonly used for keys.
    """
    spark = documents.sparkSession
    keyed_df = documents.select(
        xxhash64("doc_id").alias("key"), expr(CLEAN_TEXT_SQL).alias("text")
    )
    texts_df = keyed_df.join(
        broadcast(bounded_sample(keyed_df.select("key"), max_documents)), "key"
    ).select("text")
    hashed_words_sql = f"transform(split({literal(_CODE_WORDS)}, '[ \\n]'), word -> struct(xxhash64(id, word), word AS word))"
    code_words_df = spark.range(100).selectExpr(
        f"array_join(sort_array({hashed_words_sql}).word, ' ')"
    )
    word_pattern = literal(
        f"(?<!{_TOKEN_CHARACTER})[A-Za-z][a-z]+(?!{_TOKEN_CHARACTER})"
    )
    identifiers_sql = let(
        words=f"transform(regexp_extract_all(text, {word_pattern}, 0), word -> lower(word))",
        result=f"transform(words, (word, k) -> {_identifier_sql()})",
    )
    identifiers_df = texts_df.union(code_words_df).selectExpr(
        f"explode({identifiers_sql}) AS sample", "false AS is_random"
    )
    digests_df = spark.range(n_random).selectExpr(
        "sha2(string(id), 256) AS digest", "base64(unhex(digest)) AS packed"
    )
    encodings_sql = """array(
        left(digest, 32), upper(right(digest, 16)), packed, translate(reverse(packed), '+/', '-_'),
        upper(translate(packed, '+/', '')), lower(translate(reverse(packed), '+/', '')))"""
    return identifiers_df.union(
        digests_df.selectExpr(f"explode({encodings_sql})", "true")
    )


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, value_start)`` sorted by start and then by ``KINDS`` order.

    Offsets are zero-based code points, and ``end`` is exclusive. An ``assign`` span starts at its
    keyword, and ``value_start`` points to the secret itself. Spans of different kinds may overlap, but the
    model does not duplicate a pattern match. It also skips URL paths, though not query strings or
    user info. Null and empty texts have no spans. Each text is scanned in full within its row, in near-linear
    time, so duplicate rows get identical spans. An existing ``secrets`` column is overwritten,
    and empty input returns an empty DataFrame.
    """
    return documents.withColumn(
        "secrets", evaluate_once(expr(let(body=CLEAN_TEXT_SQL, result=_spans(model))))
    )


def mask_secrets(
    documents: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets into a single mask.

    Keywords are preserved. Every row is kept and scanned in full regardless of length, so duplicate rows are
    masked identically. Texts without a secret (including null and empty ones) and all other columns, whatever
    their names, are unchanged. Empty input returns an empty DataFrame.
    """
    replacement_sql = (
        f"struct(span.value_start AS start, span.end AS end, {literal(mask)} AS mask)"
    )
    masked_sql = replace_spans_sql(f"transform(spans, span -> {replacement_sql})")
    result_sql = let(
        body=CLEAN_TEXT_SQL,
        spans=_spans(model),
        result=f"if(size(spans) = 0, string(text), {masked_sql})",
    )
    return documents.withColumn("text", evaluate_once(expr(result_sql)))


def _spans(model: RandomnessModel) -> str:
    """Return SQL for the secret spans in ``body``."""

    def to_spans(
        kind: str, matches: str, value_length: str = "length(hit.found)"
    ) -> str:
        fields = f"hit.end - length(hit.found) AS start, {KINDS.index(kind)} AS kind, hit.end AS end"
        return f"transform({matches}, hit -> struct({fields}, hit.end - {value_length} AS value_start))"

    def pack_offsets(spans: str) -> str:
        return f"transform({spans}, span -> shiftleft(bigint(span.value_start), 32) + span.end)"

    assignments = to_spans(
        "assign",
        regex_matches_sql(_ASSIGNMENT),
        f"length(regexp_extract(hit.found, {literal(_ASSIGNMENT)}, 2))",
    )
    tokens = regex_matches_sql(
        f"{_URL_PATH}|(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{model.min_length},}}={{0,2}}"
    )
    is_random = f"left(hit.found, 1) NOT IN ('.', ':') AND {model.ratio('hit.found')} >= {model.min_ratio}D"
    start = "int(shiftright(extent, 32))"
    end = "int(extent & 4294967295)"
    random_span = f"struct({start} AS start, {KINDS.index('random')} AS kind, {end} AS end, {start} AS value_start)"
    kind_name = f"array({literals(KINDS)})[span.kind]"
    return let(
        assigned=f"filter({assignments}, span -> span.end - span.value_start >= {_MIN_ASSIGNED_VALUE_LENGTH})",
        known=f"concat(assigned, {to_spans('access', regex_matches_sql(_ACCESS_KEY))}, {to_spans('hex', regex_matches_sql(_HEX))})",
        unlikely=to_spans("random", f"filter({tokens}, hit -> {is_random})"),
        added=f"transform(array_except({pack_offsets('unlikely')}, {pack_offsets('known')}), extent -> {random_span})",
        result=f"""transform(sort_array(concat(known, added)), span ->
            struct({kind_name} AS kind, span.start AS start, span.end AS end, span.value_start AS value_start))""",
    )


def _identifier_sql() -> str:
    """Return SQL for an identifier built from ``word``, the k-th element of ``words``; k selects the naming style."""
    parts = "word, get(words, k + 1), get(words, k + 2)"
    number = "string(pmod(xxhash64(word, k), 100000000))"
    separator = "array('_', '-', '/')[length(word) % 3]"
    styles = (
        "word",
        "upper(word)",
        f"concat_ws('', {parts})",
        "concat_ws('', word, initcap(get(words, k + 1)), initcap(get(words, k + 2)))",
        f"replace(initcap(concat_ws(' ', {parts})), ' ')",
        f"concat_ws('_', {parts})",
        f"upper(concat_ws('_', {parts}))",
        f"concat_ws('-', {parts})",
        f"concat_ws('/', {parts})",
        "repeat(array('_', '-', '/', '+', 'x', 'X', '0')[k % 7], 2 + k % 5) || word",
        f"concat_ws({separator}, word, left({number}, 2 + k % 7), initcap(get(words, k + 1)))",
        f"concat_ws({separator}, word || left({number}, 2), right({number}, 4), get(words, k + 1))",
    )
    return f"elt(k % {len(styles)} + 1, {', '.join(styles)})"
