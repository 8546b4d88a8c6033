-- uses: response_outcomes
SELECT kind, response_id, run_id, received_at
FROM response_outcomes
WHERE outcome IN ('ok', 'no_idnums', 'empty_idnums', 'no_valid_ids')
