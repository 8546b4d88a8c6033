-- An ID is listed until its first success, and listing ends with the first pass that has no success.
-- uses: pending_ids, download_attempts
WITH attempts AS (
  SELECT id, response_id, outcome, row_number() OVER (PARTITION BY id ORDER BY received_at, response_id) AS round_no
  FROM download_attempts SEMI JOIN pending_ids USING (id)
  WHERE kind = 'cif'
), successes AS (
  SELECT id, min(round_no) AS succeeds_in FROM attempts WHERE outcome = 'ok' GROUP BY id
), last_pass AS (
  SELECT min(n) AS n
  FROM (SELECT 1 AS n UNION SELECT succeeds_in + 1 FROM successes EXCEPT SELECT succeeds_in FROM successes)
), listed AS (
  SELECT *, row_number() OVER (PARTITION BY round_no ORDER BY length(ltrim(id, '0')), ltrim(id, '0'), id) - 1 AS place
  FROM (
    SELECT id, unnest(generate_series(1, least(succeeds_in, (SELECT n FROM last_pass)))) AS round_no
    FROM pending_ids LEFT JOIN successes USING (id)
  )
)
SELECT round_no::INT AS round_no, id, place // 1000 + 1 AS batch, (place % 1000 + 1)::INT AS pos,
  place // 500 + 1 AS chunk_no, response_id, coalesce(outcome, 'no_response') AS outcome
FROM listed LEFT JOIN attempts USING (id, round_no)
