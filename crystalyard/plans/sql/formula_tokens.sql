-- The tokens of every formula in the catalog, a property answer or a CIF, with their bracket depth.
-- uses: property_rows, structure_tags
WITH split AS (
  SELECT structured_formula, regexp_extract_all(structured_formula, '[A-Za-z][a-z]*|[0-9.]+|[^\s\v]') AS tokens
  FROM (
    SELECT structured_formula FROM crystal_entries UNION SELECT structured_formula FROM property_rows
    UNION SELECT value FROM structure_tags WHERE tag = '_chemical_formula_structural'
  )
), typed AS (
  SELECT *,
    CASE
      WHEN token IN ('(', '[') THEN 'open'
      WHEN token IN (')', ']') THEN 'close'
      WHEN token SIMILAR TO '[0-9.]+' THEN 'amount'
      WHEN token IN (SELECT symbol FROM chem_elements) THEN 'symbol'
      WHEN token SIMILAR TO '[A-Za-z]+' THEN 'word'
      ELSE 'foreign'
    END AS kind
  FROM (SELECT structured_formula, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split)
)
SELECT *, lag(kind, 1, 'open') OVER w AS kind_before,
  CASE WHEN lead(kind) OVER w = 'amount' THEN TRY_CAST(lead(token) OVER w AS DOUBLE) ELSE 1 END AS factor,
  sum(CASE kind WHEN 'open' THEN 1 WHEN 'close' THEN -1 ELSE 0 END) OVER w AS depth
FROM typed
WINDOW w AS (PARTITION BY structured_formula ORDER BY place)
