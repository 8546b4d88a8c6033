WITH named AS (
  SELECT run_id, test_mode, array_to_string(element_counts, '_') AS counts,
    base_folder || CASE WHEN base_folder = '' OR ends_with(base_folder, '/') THEN '' ELSE '/' END
      || array_to_string(anions, '_') || '_elements_' || counts AS folder,
    folder || '/crystal_dataset_' || CASE WHEN test_mode THEN 'test_mode' ELSE counts || '_elements' END
      || '.csv' AS dataset_path
  FROM harvest_runs
)
SELECT run_id, folder, dataset_path, count(*) OVER (PARTITION BY dataset_path) AS n_sharing FROM named
