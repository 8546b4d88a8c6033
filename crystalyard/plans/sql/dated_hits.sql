-- uses: search_tokens
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY place))::INT AS pos,
  run_id, anion, num_elements, token AS id, received_at
FROM search_tokens
WHERE token SIMILAR TO '[0-9]+'
