-- uses: sample_ids, latest_properties, formula_spellings, formula_deliveries, artifact_store
WITH typed AS (
  SELECT unnest(test_ids) AS id FROM harvest_runs WHERE test_mode
), given AS (
  SELECT id, count(*) AS n_listed
  FROM (SELECT id FROM typed UNION ALL SELECT id FROM sample_ids WHERE NOT EXISTS (SELECT 1 FROM typed))
  GROUP BY id
), images AS (
  SELECT id, path AS image_path,
    'color=true&dispersion=false&height=300&indices=false&intonly=false&lambda=1.5418'
    || '&plot=THETA2&radiation=XRAY&standardized=true&uparam=0.05&vparam=-0.06&width=300'
    || '&wparam=0.07&xmax=60&xmin=0.1&xstep=0.1&zzzparam=0.55' AS image_params
  FROM artifact_store WHERE kind = 'image'
), exports AS (
  SELECT id, path AS xy_path,
    'color=false&dispersion=false&height=300&indices=false&intonly=false&lambda=1.5418'
    || '&plot=THETA2&radiation=XRAY&standardized=true&uparam=0.05&vparam=-0.06&width=300'
    || '&wparam=0.07&xmax=90&xmin=0.1&xstep=0.1&xzero=0.0&zzzparam=0.55' AS xy_params
  FROM artifact_store WHERE kind = 'xy'
)
SELECT id,
  CASE WHEN reduced_formula IS NULL AND EXISTS (SELECT 1 FROM formula_deliveries WHERE has_formula)
    THEN 0 ELSE n_listed END AS dataset_rows,
  reduced_formula, image_path, image_params, xy_path, xy_params
FROM given
LEFT JOIN latest_properties USING (id)
LEFT JOIN formula_spellings USING (structured_formula)
LEFT JOIN images USING (id)
LEFT JOIN exports USING (id)
