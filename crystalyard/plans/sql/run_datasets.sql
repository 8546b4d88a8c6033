-- uses: normal_run_rows, preview_dataset, run_folders
SELECT run_id, dataset_path, id, collection_code, structured_formula, reduced_formula
FROM (SELECT * FROM normal_run_rows UNION ALL SELECT * FROM preview_dataset) JOIN run_folders USING (run_id)
