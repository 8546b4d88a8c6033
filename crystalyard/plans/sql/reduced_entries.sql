-- uses: formula_spellings
SELECT * FROM crystal_entries LEFT JOIN formula_spellings USING (structured_formula)
