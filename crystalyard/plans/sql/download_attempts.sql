-- Each artifact response once, with its outcome, payload and file name.
SELECT *, octet_length(payload) AS n_bytes, sha256(payload) AS sha256,
  CASE kind
    WHEN 'cif' THEN 'cifs/' || id || '.cif'
    WHEN 'image' THEN 'images/' || number || '_powder_pattern.jpg'
    ELSE 'xy_exports/' || number || '_xy_export.csv'
  END AS path,
  CASE
    WHEN status IS NULL THEN 'network_error'
    WHEN kind = 'cif' AND status = 403 AND contains(body, 'Cif download limit exceeded') THEN 'quota_exceeded'
    WHEN status <> 200 THEN 'http_error'
    ELSE 'ok'
  END AS outcome
FROM (
  SELECT DISTINCT *,
    coalesce(CASE WHEN kind = 'image' THEN content ELSE encode(body) END, ''::BLOB) AS payload,
    coalesce(nullif(ltrim(id, '0'), ''), '0') AS number
  FROM artifact_responses
)
