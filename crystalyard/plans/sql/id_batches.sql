-- uses: pending_places
SELECT id, place // 1000 + 1 AS batch, (place % 1000 + 1)::INT AS pos FROM pending_places
