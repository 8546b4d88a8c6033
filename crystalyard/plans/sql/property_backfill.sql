-- uses: downloaded_ids, latest_properties, formula_spellings, reduced_entries
SELECT id, collection_code, structured_formula, reduced_formula,
  CASE
    WHEN id NOT IN (SELECT unnest(ids) FROM property_responses) THEN 'never_requested'
    WHEN id NOT IN (SELECT id FROM latest_properties) THEN 'chunk_rejected'
    ELSE 'bad_formula'
  END AS reason
FROM downloaded_ids LEFT JOIN reduced_entries USING (id)
WHERE id SIMILAR TO '[0-9]+'
  AND id NOT IN (SELECT id FROM latest_properties JOIN formula_spellings USING (structured_formula))
