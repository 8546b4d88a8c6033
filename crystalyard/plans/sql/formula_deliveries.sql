-- Per run with accepted property answers: whether some header names the formula.
-- uses: chunk_check, property_lines
SELECT run_id, bool_or(list_contains(header, 'StructuredFormula')) AS has_formula
FROM chunk_check JOIN property_lines USING (chunk_id)
WHERE verdict = 'ok'
GROUP BY run_id
