-- uses: attach_ids
SELECT *, count(*) OVER (PARTITION BY id) AS n_seen
FROM attach_ids
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, chunk_id DESC, pos DESC) = 1
