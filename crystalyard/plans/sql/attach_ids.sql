-- uses: property_rows, chunk_check
SELECT chunk_id, pos, run_id, received_at, id, collection_code, structured_formula
FROM (
  SELECT chunk_id, run_id, received_at, unnest(ids) AS id, generate_subscripts(ids, 1)::INT AS pos
  FROM (SELECT DISTINCT * FROM property_responses)
)
JOIN property_rows USING (chunk_id, pos)
WHERE chunk_id IN (SELECT chunk_id FROM chunk_check WHERE verdict = 'ok')
