-- uses: compound_elements
WITH distances AS (
  SELECT s.reduced_formula, p.reduced_formula AS parent_formula,
    sum(abs(s.fraction - p.fraction)) + 1 - sum(s.fraction) AS distance
  FROM compound_elements s JOIN compound_elements p USING (symbol)
  WHERE contains(s.reduced_formula, '.') AND NOT contains(p.reduced_formula, '.')
  GROUP BY s.reduced_formula, p.reduced_formula, p.n_symbols
  HAVING count(*) = p.n_symbols
), nearest AS (
  SELECT * FROM distances QUALIFY distance <= min(distance) OVER (PARTITION BY reduced_formula) + 1e-9
)
SELECT reduced_formula, n_entries, min(parent_formula) AS parent_formula,
  1 - arg_min(distance, parent_formula) / 2 AS similarity
FROM compound_elements LEFT JOIN nearest USING (reduced_formula)
WHERE contains(reduced_formula, '.')
GROUP BY reduced_formula, n_entries
