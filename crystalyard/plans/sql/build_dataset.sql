-- uses: oxide_and_sulfide_rows
SELECT * FROM oxide_and_sulfide_rows WHERE id NOT IN (SELECT line FROM ledger_lines)
