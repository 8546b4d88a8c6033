-- uses: ledger_scan
SELECT id FROM ledger_scan WHERE id SIMILAR TO '[0-9]+' ORDER BY length(ltrim(id, '0')), ltrim(id, '0'), id LIMIT 5
