-- uses: catalog_search, downloaded_ids, artifact_store, latest_properties
SELECT anion, num_elements, count(DISTINCT id) AS n_entries,
  count(DISTINCT id) FILTER (has_cif) AS n_cif,
  count(DISTINCT id) FILTER (has_properties) AS n_properties,
  count(DISTINCT id) FILTER (has_image) AS n_image,
  count(DISTINCT id) FILTER (has_xy) AS n_xy,
  count(DISTINCT id) FILTER (has_cif AND has_properties AND has_image AND has_xy) AS n_complete
FROM (
  SELECT *,
    id IN (SELECT id FROM downloaded_ids) AS has_cif,
    id IN (SELECT id FROM latest_properties) AS has_properties,
    id IN (SELECT id FROM artifact_store WHERE kind = 'image') AS has_image,
    id IN (SELECT id FROM artifact_store WHERE kind = 'xy') AS has_xy
  FROM catalog_search
)
GROUP BY ROLLUP (anion, num_elements)
