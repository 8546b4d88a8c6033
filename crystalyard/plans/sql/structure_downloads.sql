SELECT DISTINCT response_id, run_id, id, received_at FROM artifact_responses WHERE kind = 'cif' AND status = 200
