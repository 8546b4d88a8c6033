-- uses: search_hits, run_pending_ids, run_properties, formula_deliveries
SELECT run_id, id, collection_code, structured_formula, reduced_formula
FROM search_hits
LEFT JOIN (SELECT * FROM run_properties SEMI JOIN run_pending_ids USING (run_id, id)) USING (run_id, id)
WHERE run_id IN (SELECT run_id FROM run_pending_ids)
  AND (reduced_formula IS NOT NULL OR run_id IN (SELECT run_id FROM formula_deliveries WHERE NOT has_formula))
