-- uses: run_pending_ids, listed_ids, pattern_params, run_folders
SELECT run_id, id, kind, params,
  folder || printf(
    CASE kind WHEN 'image' THEN '/images/%s_powder_pattern.jpg' ELSE '/xy_exports/%s_xy_export.csv' END,
    coalesce(nullif(ltrim(id, '0'), ''), '0')) AS path
FROM (SELECT * FROM run_pending_ids UNION SELECT * FROM listed_ids WHERE id SIMILAR TO '[0-9]+')
JOIN (
  SELECT run_id, kind, string_agg(param || '=' || setting, '&' ORDER BY param) AS params
  FROM pattern_params
  WHERE param <> 'error'
  GROUP BY ALL
) USING (run_id)
JOIN run_folders USING (run_id)
