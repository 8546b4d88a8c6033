-- uses: export_patterns, pattern_requests
WITH requests AS (
  SELECT id, kind, run_id, params, outcome, sha256, row_number() OVER (ORDER BY started_at, run_id) AS turn
  FROM export_patterns JOIN pattern_requests USING (run_id, id, kind) JOIN harvest_runs USING (run_id)
), history AS (
  SELECT id, kind, arg_max(run_id, turn) FILTER (outcome = 'ok') AS run_id,
    arg_max(params, turn) FILTER (outcome = 'ok') AS params, arg_max(sha256, turn) FILTER (outcome = 'ok') AS sha256,
    count(DISTINCT params) FILTER (outcome = 'ok') AS n_settings, arg_max(params, turn) AS wanted_params
  FROM requests
  GROUP BY id, kind
)
SELECT *, CASE WHEN n_settings = 0 THEN 'missing' WHEN params = wanted_params THEN 'current' ELSE 'stale' END AS state
FROM history
