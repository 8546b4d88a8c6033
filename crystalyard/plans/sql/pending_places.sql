-- uses: pending_ids
SELECT id, row_number() OVER (ORDER BY length(ltrim(id, '0')), ltrim(id, '0'), id) - 1 AS place FROM pending_ids
