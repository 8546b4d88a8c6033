-- uses: structure_table
WITH RECURSIVE comparable AS (
  SELECT * FROM structure_table
  WHERE reduced_formula IS NOT NULL AND space_group IS NOT NULL AND COLUMNS('length_|angle_') > 0
), links AS (
  SELECT one.id, other.id AS other_id
  FROM comparable one JOIN comparable other USING (reduced_formula, space_group)
  WHERE abs(one.length_a - other.length_a) <= 0.01 * greatest(one.length_a, other.length_a) + 1e-9
    AND abs(one.length_b - other.length_b) <= 0.01 * greatest(one.length_b, other.length_b) + 1e-9
    AND abs(one.length_c - other.length_c) <= 0.01 * greatest(one.length_c, other.length_c) + 1e-9
    AND abs(one.angle_alpha - other.angle_alpha) <= 1 + 1e-9
    AND abs(one.angle_beta - other.angle_beta) <= 1 + 1e-9
    AND abs(one.angle_gamma - other.angle_gamma) <= 1 + 1e-9
), chains AS (
  SELECT * FROM links
  UNION
  SELECT chains.id, links.other_id FROM chains JOIN links ON chains.other_id = links.id
)
SELECT id, reduced_formula, space_group,
  first(other_id ORDER BY length(ltrim(other_id, '0')), ltrim(other_id, '0'), other_id) AS phase_id,
  count(*) AS phase_size
FROM comparable JOIN chains USING (id)
GROUP BY ALL
