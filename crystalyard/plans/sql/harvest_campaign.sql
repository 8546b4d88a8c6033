-- uses: search_hits, ledger_scan, artifact_store, latest_properties, custom_property_dataset
-- uses: formula_spellings, formula_deliveries
WITH open_hits AS (
  SELECT * FROM search_hits ANTI JOIN ledger_scan USING (id)
), first_list AS (
  SELECT 1 AS command_no, id, count(*) AS n_hits, 'saved/O-2_elements_3/' AS folder, 'image' AS kind,
    'color=false&dispersion=false&height=500&indices=false&intonly=false&lambda=1.5418'
    || '&plot=THETA2&radiation=XRAY&standardized=true&uparam=0.05&vparam=-0.06&width=500'
    || '&wparam=0.07&xmax=90&xmin=0.1&xstep=0.1&zzzparam=0.55' AS params
  FROM open_hits WHERE anion = 'O-2' AND num_elements = 3 GROUP BY id
), second_list AS (
  SELECT 2, id, count(*), 'saved/O-2_S-2_elements_3_4/', 'xy',
    'color=false&dispersion=false&height=300&indices=false&intonly=false&lambda=0.7093'
    || '&plot=THETA2&radiation=XRAY&standardized=true&uparam=0.05&vparam=-0.06&width=300'
    || '&wparam=0.07&xmax=60&xmin=0.1&xstep=0.1&xzero=0.0&zzzparam=0.55'
  FROM open_hits
  WHERE anion IN ('O-2', 'S-2') AND num_elements IN (3, 4)
    AND id NOT IN (SELECT id FROM first_list INTERSECT SELECT id FROM artifact_store WHERE kind = 'cif')
  GROUP BY id
)
SELECT command_no, id,
  (row_number() OVER (PARTITION BY command_no ORDER BY length(ltrim(id, '0')), ltrim(id, '0'), id) - 1) // 1000 + 1
    AS batch,
  folder || cif AS cif_path, folder || path AS pattern_path, CASE WHEN path IS NOT NULL THEN params END AS params,
  CASE WHEN reduced_formula IS NOT NULL OR NOT has_formula THEN n_hits ELSE 0 END AS dataset_rows, reduced_formula,
  CASE WHEN command_no = 2 AND dataset_rows > 0 THEN space_group END AS space_group,
  CASE WHEN command_no = 2 AND dataset_rows > 0 THEN cell_volume END AS cell_volume
FROM (
  SELECT *, (SELECT bool_or(has_formula) FROM formula_deliveries) AS has_formula
  FROM (SELECT * FROM first_list UNION ALL SELECT * FROM second_list)
)
LEFT JOIN (SELECT id, path AS cif FROM artifact_store WHERE kind = 'cif') USING (id)
LEFT JOIN artifact_store USING (id, kind)
LEFT JOIN latest_properties USING (id)
LEFT JOIN formula_spellings USING (structured_formula)
LEFT JOIN (SELECT id, space_group, cell_volume FROM custom_property_dataset) USING (id)
