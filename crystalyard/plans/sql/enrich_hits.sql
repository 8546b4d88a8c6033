-- uses: search_hits, latest_properties, formula_spellings, ledger_scan
SELECT response_id, pos, id, collection_code, structured_formula, reduced_formula,
  CASE
    WHEN id IN (SELECT id FROM ledger_scan) THEN 'in_ledger'
    WHEN chunk_id IS NULL THEN 'no_properties'
    WHEN structured_formula IS NULL THEN 'no_formula'
    WHEN reduced_formula IS NULL THEN 'invalid_formula'
    ELSE 'kept'
  END AS fate
FROM search_hits LEFT JOIN latest_properties USING (id) LEFT JOIN formula_spellings USING (structured_formula)
