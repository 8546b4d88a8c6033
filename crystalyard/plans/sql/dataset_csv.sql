-- uses: reduced_entries
SELECT id, collection_code, nullif(structured_formula, '') AS structured_formula, reduced_formula FROM reduced_entries
