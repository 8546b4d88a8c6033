-- uses: sample_ids, reduced_entries
SELECT id, collection_code, structured_formula, reduced_formula
FROM sample_ids LEFT JOIN reduced_entries USING (id)
WHERE reduced_formula IS NOT NULL OR NOT EXISTS (SELECT 1 FROM sample_ids JOIN crystal_entries USING (id))
