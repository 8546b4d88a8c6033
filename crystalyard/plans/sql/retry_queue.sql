-- uses: download_attempts, ledger_scan, structure_downloads
SELECT id, kind, count(*) AS attempts, count(DISTINCT run_id) AS n_runs,
  min(received_at) AS first_at, max(received_at) AS last_at,
  last(outcome ORDER BY received_at, response_id) AS last_outcome,
  id IN (SELECT id FROM ledger_scan UNION SELECT id FROM structure_downloads) AS skipped_on_resume
FROM download_attempts
GROUP BY id, kind
HAVING bool_and(outcome <> 'ok')
