-- uses: latest_properties
SELECT e.id, n_elements, collection_name,
  coalesce(p.collection_code, e.collection_code) AS collection_code,
  coalesce(p.structured_formula, e.structured_formula) AS structured_formula,
  CASE
    WHEN p.collection_code IS NOT NULL AND p.collection_code IS DISTINCT FROM e.collection_code THEN 'updated'
    WHEN p.structured_formula IS NOT NULL AND p.structured_formula IS DISTINCT FROM e.structured_formula THEN 'updated'
    ELSE 'unchanged'
  END AS merge_action
FROM crystal_entries e LEFT JOIN latest_properties p USING (id)
UNION ALL
SELECT id, NULL, NULL, collection_code, structured_formula, 'inserted'
FROM latest_properties ANTI JOIN crystal_entries USING (id)
WHERE id SIMILAR TO '[0-9]+' AND (collection_code IS NOT NULL OR structured_formula IS NOT NULL)
