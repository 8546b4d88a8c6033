-- uses: property_lines
SELECT chunk_id, run_id, n_ids, n_rows,
  CASE
    WHEN status IS NULL THEN 'network_error'
    WHEN status <> 200 THEN 'http_error'
    WHEN n_rows < n_ids THEN 'too_few_rows'
    WHEN n_rows > n_ids THEN 'too_many_rows'
    ELSE 'ok'
  END AS verdict
FROM (
  SELECT DISTINCT chunk_id, run_id, status, len(ids)::INT AS n_ids,
    CASE WHEN status = 200 THEN coalesce(n, 0)::INT END AS n_rows
  FROM property_responses
  LEFT JOIN (SELECT chunk_id, count(*) AS n FROM property_lines GROUP BY ALL) USING (chunk_id)
)
