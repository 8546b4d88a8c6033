-- uses: search_hits
SELECT DISTINCT id FROM search_hits
