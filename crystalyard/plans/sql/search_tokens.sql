-- uses: search_texts
SELECT response_id, run_id, received_at, anion, num_elements,
  unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (SELECT *, regexp_extract_all(text, '[^\s\v]+') AS tokens FROM search_texts WHERE accepted)
