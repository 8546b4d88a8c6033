-- uses: reduced_entries
SELECT id, structured_formula, reduced_formula FROM reduced_entries
