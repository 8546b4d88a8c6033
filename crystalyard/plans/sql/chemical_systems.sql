-- uses: compound_elements
WITH systems AS (
  SELECT chemical_system, n_symbols::INT AS n_symbols, sum(n_entries)::BIGINT AS n_entries, count(*) AS n_formulas
  FROM (
    SELECT n_symbols, n_entries, string_agg(symbol, '-' ORDER BY symbol) AS chemical_system
    FROM compound_elements
    GROUP BY reduced_formula, n_symbols, n_entries
  )
  GROUP BY ALL
), members AS (
  SELECT *, unnest(string_split(chemical_system, '-')) AS symbol FROM systems
), contained AS (
  SELECT whole.chemical_system, part.n_entries AS n_part
  FROM members whole JOIN members part ON part.symbol = whole.symbol AND part.n_symbols <= whole.n_symbols
  GROUP BY whole.chemical_system, part.chemical_system, part.n_entries, part.n_symbols
  HAVING count(*) = part.n_symbols
)
SELECT systems.*, sum(n_part)::BIGINT AS n_entries_within
FROM systems JOIN contained USING (chemical_system)
GROUP BY ALL
