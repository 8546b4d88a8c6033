-- Each valid formula with its reduced formula.
-- uses: formula_amounts
WITH ordered AS (
  SELECT structured_formula, bool_and(units % 100000000 = 0) AS whole,
    list(symbol ORDER BY electronegativity NULLS LAST, symbol) AS symbols,
    list(units ORDER BY electronegativity NULLS LAST, symbol) AS amounts,
    list(electronegativity ORDER BY electronegativity NULLS LAST, symbol) AS pulls
  FROM formula_amounts JOIN chem_elements USING (symbol)
  GROUP BY structured_formula
), factored AS (
  SELECT *, list_reduce(amounts, lambda a, b: gcd(a, b)) AS common,
    CASE WHEN len(symbols) >= 3 AND abs(pulls[-1] - pulls[-2]) < 1.65
      THEN gcd(amounts[-1], amounts[-2]) // common ELSE 1 END AS anions
  FROM ordered
), written AS (
  SELECT *, list_transform(symbols, lambda symbol, i: concat(symbol,
    nullif(amounts[i] // common // CASE WHEN i > len(symbols) - 2 THEN anions ELSE 1 END, 1))) AS terms
  FROM factored
)
SELECT structured_formula,
  CASE
    WHEN NOT whole THEN array_to_string(list_transform(symbols, lambda symbol, i: symbol
      || rtrim(rtrim(printf('%d.%08d', amounts[i] // 100000000, amounts[i] % 100000000), '0'), '.')), '')
    WHEN anions > 1 THEN array_to_string(terms[:-3], '') || '(' || terms[-2] || terms[-1] || ')' || anions
    WHEN array_to_string(terms, '') IN ('H', 'N', 'O', 'F', 'Cl', 'HO', 'LiO', 'NaO', 'KO', 'RbO', 'CsO')
      THEN array_to_string(terms, '2') || '2'
    ELSE array_to_string(terms, '')
  END AS reduced_formula
FROM written
