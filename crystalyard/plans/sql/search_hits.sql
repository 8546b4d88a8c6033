-- uses: dated_hits
SELECT * EXCLUDE (received_at) FROM dated_hits
