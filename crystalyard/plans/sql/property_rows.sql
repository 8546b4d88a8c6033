-- uses: property_lines
SELECT chunk_id, pos,
  CASE WHEN code SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(code AS BIGINT) END AS collection_code,
  fields[list_position(header, 'StructuredFormula')] AS structured_formula
FROM (SELECT *, fields[list_position(header, 'CollectionCode')] AS code FROM property_lines)
