-- uses: ledger_scan, artifact_store
SELECT id FROM ledger_scan UNION SELECT id FROM artifact_store WHERE kind = 'cif'
