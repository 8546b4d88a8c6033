-- uses: search_grid
SELECT id, anion, num_elements
FROM crystal_entries
JOIN (SELECT DISTINCT anion, num_elements FROM search_grid) ON n_elements = num_elements
WHERE collection_name = 'EXPERIMENTAL_INORGANIC' AND list_contains(species, anion)
