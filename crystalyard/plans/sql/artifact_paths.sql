-- uses: download_attempts, run_folders
SELECT file AS path, kind, id, run_id, response_id,
  count(*) OVER (PARTITION BY file) AS n_writes, count(DISTINCT id) OVER (PARTITION BY file) AS n_ids
FROM (SELECT *, folder || '/' || path AS file FROM download_attempts JOIN run_folders USING (run_id))
WHERE status = 200 AND id SIMILAR TO '[0-9]+'
QUALIFY row_number() OVER (PARTITION BY file ORDER BY received_at DESC, response_id DESC) = 1
