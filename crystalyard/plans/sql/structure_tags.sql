-- The value of each tag in each stored CIF.
-- uses: stored_texts
SELECT id, tag, nullif(nullif(nullif(
  CASE WHEN rest LIKE '"%"' OR rest LIKE '''%''' THEN rest[2:-2] ELSE rest END, ''), '?'), '.') AS value
FROM (
  SELECT id, lower(regexp_extract(line, '^[^\s\v]+')) AS tag,
    arg_min(regexp_replace(line, '^[^\s\v]+[\s\v]*', ''), place) AS rest
  FROM stored_texts
  WHERE kind = 'cif' AND line[1] = '_'
  GROUP BY ALL
)
