-- uses: downloaded_ids, ledger_scan
SELECT id FROM downloaded_ids EXCEPT SELECT id FROM ledger_scan
