-- uses: search_texts, search_tokens, search_hits, download_attempts
SELECT 'search' AS kind, response_id, run_id, received_at,
  CASE
    WHEN status IS NULL THEN 'network_error'
    WHEN status <> 200 THEN 'http_error'
    WHEN NOT accepted THEN 'bad_content_type'
    WHEN text IS NULL THEN 'no_idnums'
    WHEN response_id NOT IN (SELECT response_id FROM search_tokens) THEN 'empty_idnums'
    WHEN response_id NOT IN (SELECT response_id FROM search_hits) THEN 'no_valid_ids'
    ELSE 'ok'
  END AS outcome
FROM search_texts
UNION ALL
SELECT DISTINCT 'properties', chunk_id, run_id, received_at,
  CASE WHEN status IS NULL THEN 'network_error' WHEN status <> 200 THEN 'http_error' ELSE 'ok' END
FROM property_responses
UNION ALL
SELECT kind, response_id, run_id, received_at, outcome FROM download_attempts
