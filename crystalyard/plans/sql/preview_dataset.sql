-- uses: listed_ids, run_properties, formula_deliveries
SELECT run_id, id, collection_code, structured_formula, reduced_formula
FROM listed_ids LEFT JOIN run_properties USING (run_id, id)
WHERE reduced_formula IS NOT NULL OR run_id NOT IN (SELECT run_id FROM formula_deliveries WHERE has_formula)
