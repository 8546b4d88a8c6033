-- uses: dated_hits, ledger_scan, download_attempts, attach_ids, formula_spellings, oxide_and_sulfide_rows
WITH sights(sitting, until) AS (
  VALUES (1, TIMESTAMPTZ '2025-04-01 00:00:00+00'), (2, TIMESTAMPTZ 'infinity')
), found AS (
  SELECT sitting, id FROM dated_hits JOIN sights ON received_at < until
  UNION
  SELECT 3, id FROM crystal_entries
  WHERE collection_name = 'EXPERIMENTAL_INORGANIC' AND n_elements IN (3, 4) AND list_has_any(species, ['O-2', 'S-2'])
), cifs AS (
  SELECT id, sitting AS cif_sitting, sha256
  FROM download_attempts JOIN sights ON received_at < until JOIN found USING (sitting, id)
  WHERE kind = 'cif' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY sitting, received_at DESC, response_id DESC) = 1
), pending AS (
  SELECT * FROM found LEFT JOIN cifs USING (id)
  WHERE id NOT IN (SELECT id FROM ledger_scan) AND sitting <= coalesce(cif_sitting, 3)
), offered AS (
  SELECT sitting, id, collection_code, reduced_formula
  FROM attach_ids JOIN sights ON received_at < until LEFT JOIN formula_spellings USING (structured_formula)
  QUALIFY row_number() OVER (PARTITION BY sitting, id ORDER BY received_at DESC, chunk_id DESC, pos DESC) = 1
  UNION
  SELECT 3, id, collection_code, reduced_formula FROM oxide_and_sulfide_rows
), saved AS (
  SELECT id, sitting AS dataset_sitting, collection_code, reduced_formula
  FROM offered JOIN pending USING (sitting, id)
  WHERE reduced_formula IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY sitting DESC) = 1
)
SELECT id, count(*)::INT AS n_sittings, cif_sitting, sha256, cif_sitting IS NOT NULL AS in_ledger,
  dataset_sitting, collection_code, reduced_formula
FROM pending LEFT JOIN saved USING (id)
GROUP BY ALL
