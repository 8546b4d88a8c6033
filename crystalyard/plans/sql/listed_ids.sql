-- uses: sample_ids
SELECT run_id, unnest(CASE WHEN len(test_ids) > 0 THEN test_ids ELSE (SELECT list(id) FROM sample_ids) END) AS id
FROM harvest_runs
WHERE test_mode
