-- uses: pending_ids, download_attempts
SELECT id, count(response_id) OVER (PARTITION BY id) AS attempts, coalesce(a.outcome, 'no_response') AS outcome,
  CASE WHEN status = 200 THEN path END AS path, CASE WHEN status = 200 THEN sha256 END AS sha256,
  coalesce(status = 200, false) AS in_ledger
FROM pending_ids LEFT JOIN (SELECT * FROM download_attempts WHERE kind = 'cif') a USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY a.outcome = 'ok' DESC, received_at DESC, response_id DESC) = 1
