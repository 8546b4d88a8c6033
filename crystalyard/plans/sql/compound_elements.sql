-- The elements of each distinct reduced formula, taken from one of its entries.
-- uses: reduced_entries, formula_elements
SELECT reduced_formula, n_entries, symbol, amount, fraction, count(*) OVER (PARTITION BY id) AS n_symbols
FROM (SELECT reduced_formula, min(id) AS id, count(*) AS n_entries FROM reduced_entries GROUP BY ALL)
JOIN formula_elements USING (id)
