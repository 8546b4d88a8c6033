-- uses: downloaded_ids, artifact_store
SELECT id,
  CASE
    WHEN id NOT SIMILAR TO '[0-9]+' THEN 'malformed'
    WHEN n IS NULL THEN 'added'
    WHEN id IN (SELECT id FROM artifact_store WHERE kind = 'cif') THEN 'downloaded_again'
    ELSE 'kept'
  END AS finding,
  coalesce(n, 0) AS n_lines, id IN (SELECT id FROM crystal_entries) AS in_catalog,
  id SIMILAR TO '[0-9]+' AS in_new_ledger
FROM downloaded_ids LEFT JOIN (SELECT line AS id, count(*) AS n FROM ledger_lines GROUP BY line) USING (id)
