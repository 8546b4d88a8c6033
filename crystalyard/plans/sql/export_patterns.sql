-- uses: pattern_requests, download_attempts
SELECT run_id, id, kind, r.path, coalesce(a.outcome, 'no_response') AS outcome,
  CASE WHEN status = 200 THEN n_bytes END AS n_bytes, CASE WHEN status = 200 THEN sha256 END AS sha256
FROM pattern_requests r LEFT JOIN download_attempts a USING (run_id, id, kind)
QUALIFY row_number() OVER (
  PARTITION BY run_id, id, kind ORDER BY a.outcome = 'ok' DESC, received_at DESC, response_id DESC) = 1
