-- uses: enrich_hits, pending_ids, formula_deliveries
SELECT id, CASE WHEN fate <> 'in_ledger' THEN collection_code END AS collection_code,
  structured_formula, reduced_formula
FROM enrich_hits
WHERE fate = 'kept'
  OR (EXISTS (SELECT 1 FROM pending_ids) AND NOT (SELECT bool_or(has_formula) FROM formula_deliveries))
