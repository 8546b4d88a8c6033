-- The formulas that break the grammar, with the first rule that they break.
-- uses: formula_tokens, formula_brackets
SELECT structured_formula,
  CASE
    WHEN bool_or(kind = 'foreign') THEN 'bad_character'
    WHEN bool_or(kind = 'word') THEN 'unknown_symbol'
    WHEN min(depth) < 0 OR arg_max(depth, place) <> 0 OR bool_or(mismatched) THEN 'unbalanced'
    WHEN bool_or(kind_before || ' ' || kind IN ('open close', 'open amount', 'amount amount')) THEN 'bad_syntax'
    WHEN bool_or(kind = 'amount' AND (token = '.' OR token LIKE '%.%.%')) THEN 'bad_syntax'
  END AS defect
FROM formula_tokens
LEFT JOIN (
  SELECT DISTINCT structured_formula, true AS mismatched FROM formula_brackets WHERE pair NOT IN ('()', '[]')
) USING (structured_formula)
GROUP BY structured_formula
HAVING defect IS NOT NULL
