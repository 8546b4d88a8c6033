-- uses: attach_ids
SELECT id, NULL::BIGINT AS collection_code, NULL::VARCHAR AS structured_formula
FROM (SELECT unnest(ids) AS id FROM property_responses EXCEPT SELECT id FROM attach_ids)
