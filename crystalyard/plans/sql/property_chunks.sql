-- uses: pending_places
SELECT place // 500 + 1 AS chunk_no, count(*)::INT AS n_ids, string_agg(id, ' ' ORDER BY place) AS id_list
FROM pending_places
GROUP BY chunk_no
