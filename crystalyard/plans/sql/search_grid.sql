SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY a, c))::INT AS cell,
  anions[a] AS anion, element_counts[c] AS num_elements,
  'composition : ' || anions[a] || ' AND numberofelements : ' || element_counts[c] AS search_text
FROM (
  SELECT *, generate_subscripts(element_counts, 1) AS c
  FROM (SELECT *, generate_subscripts(anions, 1) AS a FROM harvest_runs WHERE NOT test_mode)
)
