-- uses: compound_elements
WITH RECURSIVE terms AS (
  SELECT reduced_formula AS formula, symbol, amount::BIGINT
    // list_reduce(list(amount::BIGINT) OVER (PARTITION BY reduced_formula), lambda a, b: gcd(a, b)) AS n
  FROM compound_elements
  WHERE n_symbols >= 2 AND NOT contains(reduced_formula, '.')
), blanked AS (
  SELECT t.formula, t.n, string_agg(o.symbol || o.n, ' ' ORDER BY o.symbol) AS rest
  FROM terms t JOIN terms o ON o.formula = t.formula AND o.symbol <> t.symbol
  GROUP BY t.formula, t.symbol, t.n
), links AS (
  SELECT DISTINCT a.formula, b.formula AS other FROM blanked a JOIN blanked b USING (rest, n)
), reached(formula, origin) AS (
  SELECT formula, formula FROM links GROUP BY formula HAVING formula = min(other)
  UNION
  SELECT other, origin FROM reached JOIN links USING (formula) WHERE other > origin
)
SELECT formula AS reduced_formula, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY formula
