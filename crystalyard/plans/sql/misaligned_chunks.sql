-- uses: attach_ids
WITH compared AS (
  SELECT a.*, e.collection_code AS catalog_code FROM attach_ids a LEFT JOIN crystal_entries e USING (id)
), checked AS (
  SELECT *, collection_code <> catalog_code AS wrong, EXISTS (
    SELECT 1 FROM compared o WHERE o.chunk_id = r.chunk_id AND o.id <> r.id AND o.catalog_code = r.collection_code
  ) AS borrowed
  FROM compared r
)
SELECT chunk_id, run_id, count(*) AS n_rows, count(wrong) AS n_compared, count(*) FILTER (wrong) AS n_wrong,
  count(*) FILTER (wrong AND borrowed) AS n_moved, n_moved > 0 AS misaligned
FROM checked
GROUP BY chunk_id, run_id
