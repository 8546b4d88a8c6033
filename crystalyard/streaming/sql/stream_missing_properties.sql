-- uses: structure_downloads, attach_ids
SELECT *
FROM structure_downloads d
WHERE NOT EXISTS (
  SELECT 1
  FROM attach_ids a
  WHERE a.run_id = d.run_id AND a.id = d.id
    AND epoch_us(a.received_at) - epoch_us(d.received_at) BETWEEN 0 AND 86400000000
)
