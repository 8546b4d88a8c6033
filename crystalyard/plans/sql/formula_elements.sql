-- uses: formula_amounts
SELECT id, symbol, units / 1e8 AS amount, units / sum(units) OVER (PARTITION BY id) AS fraction
FROM crystal_entries JOIN formula_amounts USING (structured_formula)
