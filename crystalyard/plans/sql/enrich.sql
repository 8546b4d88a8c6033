-- uses: search_hits
SELECT response_id, pos, id, collection_code, structured_formula FROM search_hits LEFT JOIN crystal_entries USING (id)
