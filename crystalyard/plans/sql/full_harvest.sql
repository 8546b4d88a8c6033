-- uses: id_batches, artifact_store, build_dataset_from_responses
SELECT id, batch, cif_path, image_path, xy_path, cif_path IS NOT NULL AS in_ledger,
  coalesce(n_rows, 0) AS dataset_rows, reduced_formula
FROM id_batches
LEFT JOIN (SELECT id, path AS cif_path FROM artifact_store WHERE kind = 'cif') USING (id)
LEFT JOIN (SELECT id, path AS image_path FROM artifact_store WHERE kind = 'image') USING (id)
LEFT JOIN (SELECT id, path AS xy_path FROM artifact_store WHERE kind = 'xy') USING (id)
LEFT JOIN (SELECT id, reduced_formula, count(*) AS n_rows FROM build_dataset_from_responses GROUP BY ALL) USING (id)
