-- uses: artifact_store, stored_texts, structure_tags, formula_spellings
WITH words AS (
  SELECT id, place, lower(regexp_extract(line, '^[^\s\v]+')) AS word,
    NOT regexp_matches(word, '^(_|loop_|data_)') AS is_row
  FROM stored_texts WHERE kind = 'cif' AND line <> '' AND line[1] <> '#'
), site_loops AS (
  SELECT id, min(body_starts) AS body_starts
  FROM (
    SELECT *, lag(CASE WHEN word[1] <> '_' THEN word END IGNORE NULLS) OVER w AS opener,
      lead(CASE WHEN word[1] <> '_' THEN place END IGNORE NULLS) OVER w AS body_starts
    FROM words WINDOW w AS (PARTITION BY id ORDER BY place)
  )
  WHERE word = '_atom_site_label' AND opener = 'loop_'
  GROUP BY id
), sites AS (
  SELECT id FROM words JOIN site_loops USING (id)
  WHERE place >= body_starts
  QUALIFY bool_and(is_row) OVER (PARTITION BY id ORDER BY place)
), fields AS (
  SELECT id,
    max(value) FILTER (tag = '_chemical_formula_structural') AS structured_formula,
    max(value) FILTER (tag = '_space_group_name_h-m_alt') AS space_group,
    max(number) FILTER (tag = '_cell_length_a') AS length_a,
    max(number) FILTER (tag = '_cell_length_b') AS length_b,
    max(number) FILTER (tag = '_cell_length_c') AS length_c,
    max(number) FILTER (tag = '_cell_angle_alpha') AS angle_alpha,
    max(number) FILTER (tag = '_cell_angle_beta') AS angle_beta,
    max(number) FILTER (tag = '_cell_angle_gamma') AS angle_gamma
  FROM (
    SELECT *, TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+(\.[0-9]+)?)(\([0-9]+\))?$', 1) AS DOUBLE) AS number
    FROM structure_tags
  )
  GROUP BY id
), shaped AS (
  SELECT *, cos(radians(angle_alpha)) AS a, cos(radians(angle_beta)) AS b, cos(radians(angle_gamma)) AS c,
    1 - a * a - b * b - c * c + 2 * a * b * c AS skew
  FROM fields
)
SELECT id, reduced_formula, space_group, length_a, length_b, length_c, angle_alpha, angle_beta, angle_gamma,
  CASE WHEN skew >= 0 THEN length_a * length_b * length_c * sqrt(skew) END AS cell_volume,
  coalesce(n_sites, 0)::INT AS n_sites
FROM (SELECT id FROM artifact_store WHERE kind = 'cif')
LEFT JOIN shaped USING (id)
LEFT JOIN formula_spellings USING (structured_formula)
LEFT JOIN (SELECT id, count(*) AS n_sites FROM sites GROUP BY id) USING (id)
