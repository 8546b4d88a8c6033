-- uses: formula_elements
SELECT id, n_elements, len(parsed)::INT AS formula_count,
  coalesce(array_to_string(list_sort(list_filter(parsed, lambda s: s NOT IN listed)), ','), '') AS not_in_species,
  coalesce(array_to_string(list_sort(list_filter(listed, lambda s: s <> '' AND s NOT IN parsed)), ','), '') AS not_in_formula
FROM (SELECT id, list(symbol) AS parsed FROM formula_elements GROUP BY id)
JOIN (
  SELECT id, n_elements,
    list_distinct(list_transform(coalesce(species, []), lambda s: regexp_extract(s, '^[A-Za-z]+'))) AS listed
  FROM crystal_entries
) USING (id)
WHERE not_in_species <> '' OR not_in_formula <> '' OR n_elements IS DISTINCT FROM formula_count
