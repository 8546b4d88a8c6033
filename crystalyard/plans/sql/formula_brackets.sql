-- Each opening bracket with the closing one that returns to its depth.
-- uses: formula_tokens
SELECT o.structured_formula, o.place AS opens_at, min(c.place) AS closes_at,
  o.token || arg_min(c.token, c.place) AS pair, arg_min(c.factor, c.place) AS multiplier
FROM formula_tokens o
JOIN formula_tokens c ON c.structured_formula = o.structured_formula AND c.depth = o.depth - 1 AND c.place > o.place
WHERE o.kind = 'open' AND c.kind = 'close'
GROUP BY o.structured_formula, o.place, o.token
