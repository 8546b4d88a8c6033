"""Results of the text jobs, restated as plain DuckDB SQL with no regard for scale. The tests compare the two."""

QUALITY_VERDICTS = r"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\s\v]+') AS words,
    list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\s\v]')) AS lines
  FROM documents
), phrases AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER next_five AS phrase
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
  WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
  SELECT doc_id, count(DISTINCT covered) AS n
  FROM (
    SELECT doc_id, unnest(range(place, place + 5)) AS covered
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
  )
  GROUP BY doc_id
), ledger AS (
  SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\s\v]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    len(list_filter(words, lambda word: word SIMILAR TO '\PL+')) AS letterless,
    len(list_filter(words, lambda word: word SIMILAR TO '\p{Lu}{2}\P{Ll}*')) AS shouted,
    len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS stuttered,
    len(list_filter(lines, lambda line: NOT regexp_matches(line, '[.!?…。！？]["''”»)]?[\s\v]*$'))) AS unfinished,
    (n_words < 10)::BIGINT
      + 2 * (100 * n_repeat_words > 20 * n_words)::INT
      + 4 * (100 * n_dup_lines > 40 * len(lines))::INT
      + 8 * (100 * n_symbols > 10 * n_words)::INT
      + 16 * (word_chars NOT BETWEEN 2 * n_words AND 12 * n_words)::INT
      + 32 * (100 * letterless > 40 * n_words)::INT
      + 64 * (100 * shouted > 30 * n_words)::INT
      + 128 * (100 * stuttered > 30 * n_words)::INT
      + 256 * (100 * unfinished > 50 * len(lines))::INT AS failed_rules
  FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  failed_rules & 3 <> 0 AS base_failed, failed_rules & 255 = 0 AS kept, failed_rules, 'standard-1' AS policy
FROM ledger
"""

ARCHIVED_PAGES = """
WITH payloads AS (
  SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages
), sources AS (
  SELECT *, CASE WHEN octet_length(payload) >= 100 THEN min(page_id) OVER (PARTITION BY payload) END AS source
  FROM payloads
)
SELECT page_id, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_digest,
  CASE WHEN source <> page_id THEN 'revisit' ELSE 'response' END AS record_type, nullif(source, page_id) AS refers_to
FROM sources
"""

INFILLED_DOCUMENTS = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
    [('0x' || substr(sha256('7:' || doc_id), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS h
  FROM documents
), parts AS (
  SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
    concat(array_to_string(lines[1:cuts[1]], '')) AS prefix,
    concat(array_to_string(lines[cuts[1] + 1:cuts[2]], '')) AS middle,
    concat(array_to_string(lines[cuts[2] + 1:], '')) AS suffix,
    CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
      WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn
)
SELECT doc_id, n, form,
  CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
  CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
  sha256(CASE form
    WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
    WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
    ELSE body
  END) AS output_sha256,
  sha256(body) AS restored_sha256
FROM parts
"""
