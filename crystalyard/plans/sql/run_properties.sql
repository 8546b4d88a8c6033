-- The newest properties per run and ID, from the run's own answers.
-- uses: attach_ids, formula_spellings
SELECT run_id, id, collection_code, structured_formula, reduced_formula
FROM attach_ids LEFT JOIN formula_spellings USING (structured_formula)
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY received_at DESC, chunk_id DESC, pos DESC) = 1
