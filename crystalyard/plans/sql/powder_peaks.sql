-- uses: stored_texts
WITH points AS (
  SELECT id, place, regexp_extract(line, '^[-+.0-9]+')::DOUBLE AS x,
    regexp_extract(line, '[-+.0-9]+$')::DOUBLE AS intensity
  FROM stored_texts
  WHERE kind = 'xy' AND line SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?([\s\v]*,[\s\v]*|[\s\v]+)[+-]?[0-9]+(\.[0-9]+)?'
), levels AS (
  SELECT * FROM points QUALIFY intensity IS DISTINCT FROM lag(intensity) OVER (PARTITION BY id ORDER BY place)
), peaks AS (
  SELECT * FROM levels
  WINDOW w AS (PARTITION BY id ORDER BY place)
  QUALIFY intensity > 0 AND intensity > lag(intensity) OVER w AND intensity > lead(intensity) OVER w
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY intensity DESC, place)::INT AS peak_no, x, intensity,
  100 * intensity / max(intensity) OVER (PARTITION BY id) AS relative_intensity
FROM peaks
