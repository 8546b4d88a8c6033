-- uses: search_hits
SELECT anion, num_elements, id, reason, count(DISTINCT response_id) AS n_responses
FROM (
  SELECT h.*,
    CASE
      WHEN e.id IS NULL THEN 'unknown_id'
      WHEN collection_name IS DISTINCT FROM 'EXPERIMENTAL_INORGANIC' THEN 'other_collection'
      WHEN n_elements IS DISTINCT FROM num_elements THEN 'other_count'
      WHEN NOT coalesce(list_contains(species, anion), false) THEN 'anion_absent'
    END AS reason
  FROM search_hits h LEFT JOIN crystal_entries e ON e.id = h.id
)
WHERE reason IS NOT NULL
GROUP BY ALL
