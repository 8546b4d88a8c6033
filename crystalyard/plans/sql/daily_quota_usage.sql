-- uses: download_attempts, ledger_scan
WITH requests AS (
  SELECT account, make_timestamp(epoch_us(received_at))::DATE AS usage_day, outcome,
    id IN (SELECT id FROM ledger_scan)
      OR row_number() OVER (PARTITION BY id, outcome ORDER BY received_at, response_id) > 1 AS seen
  FROM download_attempts LEFT JOIN harvest_runs USING (run_id)
  WHERE kind = 'cif'
), days AS (
  SELECT account, usage_day, count(*) AS n_requests, count(*) FILTER (outcome = 'ok') AS n_downloads,
    count(*) FILTER (outcome = 'quota_exceeded') AS n_refused, count(*) FILTER (outcome = 'ok' AND seen) AS n_repeats
  FROM requests
  GROUP BY ALL
)
SELECT *, (
  SELECT sum(o.n_downloads)::BIGINT
  FROM days o
  WHERE o.account IS NOT DISTINCT FROM d.account AND o.usage_day BETWEEN d.usage_day - 29 AND d.usage_day
) AS downloads_30d
FROM days d
