-- uses: attach_ids
WITH RECURSIVE claims AS (
  SELECT id, collection_code FROM crystal_entries WHERE collection_code IS NOT NULL
  UNION
  SELECT id, collection_code FROM attach_ids WHERE collection_code IS NOT NULL
), links AS (
  SELECT DISTINCT a.id, b.id AS other FROM claims a JOIN claims b USING (collection_code) WHERE a.id <> b.id
), reached(id, origin) AS (
  SELECT id, id FROM links GROUP BY id HAVING id < min(other)
  UNION
  SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
), members AS (
  SELECT id, min(origin) AS group_id FROM reached GROUP BY id
)
SELECT id, group_id, group_size, n_codes
FROM members JOIN (
  SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT collection_code) AS n_codes
  FROM members JOIN claims USING (id)
  GROUP BY group_id
) USING (group_id)
