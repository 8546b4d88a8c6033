-- The elements of each valid formula, with their amounts in units of 1e-8.
-- uses: formula_tokens, formula_brackets, formula_defects
SELECT structured_formula, symbol, sum(amount * 1e8)::BIGINT AS units
FROM (
  SELECT t.structured_formula, t.token AS symbol, t.factor * coalesce(product(multiplier), 1) AS amount
  FROM formula_tokens t
  LEFT JOIN formula_brackets b ON b.structured_formula = t.structured_formula AND t.place BETWEEN opens_at AND closes_at
  WHERE kind = 'symbol' AND t.structured_formula NOT IN (SELECT structured_formula FROM formula_defects)
  GROUP BY t.structured_formula, t.place, t.token, t.factor
)
GROUP BY structured_formula, symbol
HAVING units > 0
