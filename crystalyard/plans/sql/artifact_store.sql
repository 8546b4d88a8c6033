-- uses: download_attempts
SELECT id, kind, path, response_id, n_bytes, sha256
FROM download_attempts
WHERE status = 200 AND id SIMILAR TO '[0-9]+'
QUALIFY row_number() OVER (PARTITION BY id, kind ORDER BY received_at DESC, response_id DESC) = 1
