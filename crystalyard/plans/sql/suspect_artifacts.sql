-- uses: artifact_store
SELECT id, kind, CASE WHEN n_bytes = 0 THEN 'empty' ELSE 'shared_payload' END AS reason, n_bytes, sha256,
  count(*) OVER (PARTITION BY kind, sha256) AS n_sharing
FROM artifact_store
QUALIFY n_bytes = 0 OR n_sharing > 1
