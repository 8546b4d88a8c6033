-- uses: catalog_search, search_hits
SELECT id, count(*) FILTER (from_catalog) AS catalog_hits, count(*) FILTER (NOT from_catalog) AS response_hits,
  count(DISTINCT (anion, num_elements)) AS n_searches
FROM (
  SELECT id, anion, num_elements, true AS from_catalog FROM catalog_search
  UNION ALL
  SELECT id, anion, num_elements, false FROM search_hits
)
GROUP BY id
