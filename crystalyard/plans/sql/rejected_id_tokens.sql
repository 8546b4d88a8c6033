-- uses: search_tokens
SELECT response_id, token, run_id, anion, num_elements, count(*) AS n
FROM search_tokens
WHERE token NOT SIMILAR TO '[0-9]+'
GROUP BY ALL
