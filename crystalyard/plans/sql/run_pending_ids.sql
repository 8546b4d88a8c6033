-- uses: search_hits, ledger_scan, structure_downloads
SELECT DISTINCT run_id, id
FROM search_hits h JOIN harvest_runs r USING (run_id)
WHERE NOT test_mode
  AND id NOT IN (SELECT id FROM ledger_scan)
  AND NOT EXISTS (SELECT 1 FROM structure_downloads d WHERE d.id = h.id AND d.received_at < r.started_at)
