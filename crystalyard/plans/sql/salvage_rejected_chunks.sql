-- uses: chunk_check, property_rows
WITH requested AS (
  SELECT chunk_id, id, collection_code AS code, count(*) OVER (PARTITION BY chunk_id, collection_code) AS n_claims
  FROM (SELECT DISTINCT chunk_id, unnest(ids) AS id FROM property_responses)
  LEFT JOIN crystal_entries USING (id)
  WHERE chunk_id IN (SELECT chunk_id FROM chunk_check WHERE verdict IN ('too_few_rows', 'too_many_rows'))
)
SELECT q.chunk_id, q.id, r.pos, r.collection_code, r.structured_formula
FROM requested q
LEFT JOIN property_rows r ON r.chunk_id = q.chunk_id AND r.collection_code = CASE WHEN n_claims = 1 THEN code END
QUALIFY row_number() OVER (PARTITION BY q.chunk_id, q.id ORDER BY r.pos) = 1
