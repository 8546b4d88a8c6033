-- uses: artifact_store
SELECT * FROM artifact_store WHERE kind = 'cif'
