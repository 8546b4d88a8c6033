-- The rows of status-200 property answers as lists of unquoted fields, each with its header.
WITH numbered AS (
  SELECT chunk_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS pos
  FROM (
    SELECT DISTINCT chunk_id, list_filter(string_split_regex(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM property_responses
    WHERE status = 200
  )
), split AS (
  SELECT chunk_id, pos, list_transform(string_split(line, chr(9)), lambda field: nullif(
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS fields
  FROM numbered
)
SELECT r.*, h.fields AS header
FROM split r JOIN split h ON h.chunk_id = r.chunk_id AND h.pos = 0
WHERE r.pos > 0
