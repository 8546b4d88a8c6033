-- uses: reduced_entries, ledger_scan
SELECT reduced_formula, count(*) AS n_entries, count(DISTINCT structured_formula) AS n_spellings,
  count(DISTINCT collection_code) AS n_codes, count(l.id) AS n_downloaded,
  first(e.id ORDER BY length(ltrim(e.id, '0')), ltrim(e.id, '0'), e.id) AS first_id
FROM reduced_entries e LEFT JOIN ledger_scan l ON l.id = e.id
WHERE reduced_formula IS NOT NULL
GROUP BY reduced_formula
