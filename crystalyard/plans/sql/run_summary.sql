-- uses: ledger_scan, structure_downloads, response_outcomes, search_hits, run_pending_ids
SELECT run_id,
  (SELECT count(*) FROM ledger_scan) + (
    SELECT count(DISTINCT id) FROM structure_downloads ANTI JOIN ledger_scan USING (id) WHERE received_at < r.started_at
  ) AS ledger_size,
  (SELECT count(*) FROM response_outcomes WHERE run_id = r.run_id AND kind = 'search') AS n_searches,
  (SELECT count(*) FROM response_outcomes WHERE run_id = r.run_id AND kind = 'search' AND outcome <> 'ok') AS n_failed,
  (SELECT count(*) FROM search_hits WHERE run_id = r.run_id) AS n_hits,
  (SELECT count(DISTINCT id) FROM search_hits WHERE run_id = r.run_id) AS n_distinct,
  n_pending, ceil(n_pending / 1000)::BIGINT AS n_batches, ceil(n_pending / 500)::BIGINT AS n_chunks,
  (
    SELECT count(*) FROM run_pending_ids SEMI JOIN structure_downloads USING (run_id, id) WHERE run_id = r.run_id
  ) AS n_stored
FROM (
  SELECT *, (SELECT count(*) FROM run_pending_ids WHERE run_id = h.run_id) AS n_pending
  FROM harvest_runs h
  WHERE NOT test_mode
) r
