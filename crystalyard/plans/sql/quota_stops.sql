-- uses: download_attempts, structure_downloads, run_pending_ids, run_folders
WITH unfinished AS (
  SELECT * FROM run_pending_ids ANTI JOIN structure_downloads USING (run_id, id)
)
SELECT run_id, stopped_at,
  (SELECT count(*) FROM structure_downloads WHERE run_id = s.run_id AND received_at < stopped_at) AS cifs_before,
  (SELECT count(*) FROM structure_downloads WHERE run_id = s.run_id AND received_at >= stopped_at) AS cifs_after,
  (SELECT count(*) FROM unfinished WHERE run_id = s.run_id) AS ids_left,
  (SELECT count(*) FROM unfinished ANTI JOIN structure_downloads USING (id) WHERE run_id = s.run_id) AS still_missing,
  (
    SELECT first(run_id ORDER BY started_at, run_id)
    FROM harvest_runs JOIN run_folders USING (run_id)
    WHERE NOT test_mode AND folder = s.folder AND started_at > stopped_at
  ) AS resumed_by
FROM (
  SELECT run_id, folder, min(received_at) AS stopped_at
  FROM download_attempts JOIN run_folders USING (run_id)
  WHERE outcome = 'quota_exceeded'
  GROUP BY ALL
) s
