SELECT DISTINCT line AS id FROM ledger_lines WHERE regexp_matches(line, '[^\s\v]')
