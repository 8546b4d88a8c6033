SELECT *
FROM (
  SELECT unnest(test_ids) AS id, 'test_run' AS source FROM harvest_runs WHERE test_mode
  UNION
  SELECT line, 'ledger' FROM ledger_lines
)
WHERE id SIMILAR TO '[0-9]+'
