-- uses: pending_ids, latest_observations, property_lines
SELECT id, collection_code, space_group,
  CASE WHEN volume SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN volume::DOUBLE END AS cell_volume,
  CASE WHEN mass SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN mass::DOUBLE END AS density,
  NULL::VARCHAR AS reduced_formula
FROM pending_ids LEFT JOIN (
  SELECT id, collection_code, fields[list_position(header, 'SpaceGroup')] AS space_group,
    fields[list_position(header, 'CellVolume')] AS volume, fields[list_position(header, 'Density')] AS mass
  FROM latest_observations JOIN property_lines USING (chunk_id, pos)
) USING (id)
