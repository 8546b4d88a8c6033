-- uses: dated_hits, run_folders
WITH answers AS (
  SELECT response_id, received_at, folder, anion, num_elements, list(DISTINCT id) AS ids
  FROM dated_hits JOIN run_folders USING (run_id)
  GROUP BY ALL
), paired AS (
  SELECT *, lag(response_id) OVER w AS previous_id, lag(ids) OVER w AS previous_ids
  FROM answers
  WINDOW w AS (PARTITION BY folder, anion, num_elements ORDER BY received_at, response_id)
)
SELECT response_id, previous_id, folder, anion, num_elements,
  len(ids) - n_kept AS n_added, len(previous_ids) - n_kept AS n_removed, n_kept
FROM (SELECT *, len(list_intersect(ids, previous_ids)) AS n_kept FROM paired WHERE previous_id IS NOT NULL)
