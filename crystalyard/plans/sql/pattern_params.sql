-- Overrides are read as flat objects here; nested values are covered by tests against a JSON parser.
WITH defaults(key, preset) AS (VALUES
  ('width', '300'), ('height', '300'), ('radiation', 'XRAY'), ('dispersion', 'false'), ('lambda_val', '1.5418'),
  ('xmin', '0.1'), ('xmax', '60'), ('xzero', '0.0'), ('xstep', '0.1'), ('uparam', '0.05'), ('vparam', '-0.06'),
  ('wparam', '0.07'), ('plot', 'THETA2'), ('color', 'false'), ('intonly', 'false'), ('indices', 'false'),
  ('zzzparam', '0.55'), ('standardized', 'true')
), known AS (
  SELECT 'xy' AS kind, * FROM defaults UNION ALL SELECT 'image', * FROM defaults WHERE key <> 'xzero'
), wanted AS (
  SELECT run_id, 'image' AS kind, image_overrides AS text FROM harvest_runs WHERE want_image
  UNION ALL
  SELECT run_id, 'xy', xy_overrides FROM harvest_runs WHERE want_xy
), pairs AS (
  SELECT run_id, kind, unnest(keys) ->> '$' AS key, unnest(raws) AS raw, generate_subscripts(keys, 1) AS place
  FROM (
    SELECT *, '("(?:[^"\\]|\\.)*")\s*:\s*("(?:[^"\\]|\\.)*"|[^\s,}]+)' AS pair,
      regexp_extract_all(text, pair, 1) AS keys, regexp_extract_all(text, pair, 2) AS raws
    FROM wanted
    WHERE json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(text, ',\s*\}\s*$|:\s*-?(NaN|Inf)')
  )
), given AS (
  SELECT run_id, kind, key, CASE WHEN raw LIKE '"%' THEN raw ->> '$' ELSE nullif(raw, 'null') END AS chosen
  FROM pairs
  QUALIFY place = max(place) OVER (PARTITION BY run_id, kind, key)
), errors AS (
  SELECT run_id, kind, 'error' AS param, min(key) AS setting
  FROM given ANTI JOIN known USING (kind, key)
  WHERE kind = 'image'
  GROUP BY run_id, kind
)
SELECT * FROM errors
UNION ALL
SELECT run_id, kind, replace(key, 'lambda_val', 'lambda'),
  coalesce(CASE WHEN preset IN ('true', 'false') THEN lower(chosen) ELSE chosen END, preset)
FROM wanted JOIN known USING (kind) LEFT JOIN given USING (run_id, kind, key) ANTI JOIN errors USING (run_id, kind)
