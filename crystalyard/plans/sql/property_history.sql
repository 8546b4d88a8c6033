-- uses: attach_ids
WITH flagged AS (
  SELECT *, row_number() OVER w = 1
    OR collection_code IS DISTINCT FROM lag(collection_code) OVER w
    OR structured_formula IS DISTINCT FROM lag(structured_formula) OVER w AS changed
  FROM attach_ids
  WINDOW w AS (PARTITION BY id ORDER BY received_at, chunk_id, pos)
), numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY received_at, chunk_id, pos) AS version_no
  FROM flagged
)
SELECT id, version_no, collection_code, structured_formula, min(received_at) AS valid_from,
  lead(min(received_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS n_seen
FROM numbered
GROUP BY id, version_no, collection_code, structured_formula
