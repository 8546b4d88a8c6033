-- uses: artifact_store, downloaded_ids
SELECT *, id IN (SELECT id FROM downloaded_ids) AS in_ledger FROM artifact_store
