SELECT id, collection_code, structured_formula FROM crystal_entries
