-- The dataset of the default search, before any ID is left out for being in the ledger.
-- uses: reduced_entries
SELECT id, collection_code, structured_formula, reduced_formula
FROM (SELECT *, unnest(['O-2', 'S-2']) AS anion FROM reduced_entries)
WHERE collection_name = 'EXPERIMENTAL_INORGANIC' AND n_elements IN (3, 4) AND list_contains(species, anion)
  AND reduced_formula IS NOT NULL
