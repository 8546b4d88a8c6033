-- uses: search_hits
SELECT id FROM search_hits EXCEPT SELECT line FROM ledger_lines
