-- uses: latest_observations
SELECT id, chunk_id, collection_code, structured_formula, n_seen FROM latest_observations
