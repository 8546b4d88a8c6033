-- The trimmed lines of each stored CIF and XY export.
-- uses: artifact_store, download_attempts
SELECT id, kind, trim(unnest(lines), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line,
  generate_subscripts(lines, 1) AS place
FROM (
  SELECT id, kind, string_split(coalesce(body, ''), chr(10)) AS lines
  FROM download_attempts SEMI JOIN artifact_store USING (response_id)
  WHERE kind <> 'image'
)
