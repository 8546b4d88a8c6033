-- uses: normal_run_rows, run_pending_ids, run_folders
WITH writers AS (
  SELECT run_id, dataset_path, row_number() OVER w AS turn, lead(run_id) OVER w AS replaced_by
  FROM harvest_runs JOIN run_folders USING (run_id) SEMI JOIN run_pending_ids USING (run_id)
  WINDOW w AS (PARTITION BY dataset_path ORDER BY started_at, run_id)
), held AS (
  SELECT * FROM normal_run_rows JOIN writers USING (run_id)
)
SELECT dataset_path, id, reduced_formula, run_id AS written_by, replaced_by
FROM held ANTI JOIN (SELECT * FROM held WHERE replaced_by IS NULL) USING (dataset_path, id)
QUALIFY row_number() OVER (PARTITION BY dataset_path, id ORDER BY turn DESC) = 1
