-- uses: attach_ids, property_lines
SELECT chunk_id, pos, id, collection_code, structured_formula, space_group,
  CASE WHEN volume SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN volume::DOUBLE END AS cell_volume,
  CASE WHEN kelvin SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN kelvin::DOUBLE END AS temperature
FROM (
  SELECT *, fields[list_position(header, 'SpaceGroup')] AS space_group,
    fields[list_position(header, 'CellVolume')] AS volume, fields[list_position(header, 'Temperature')] AS kelvin
  FROM attach_ids JOIN property_lines USING (chunk_id, pos)
)
UNION ALL BY NAME
SELECT id, collection_code, structured_formula FROM crystal_entries
