-- uses: formula_amounts, formula_defects
SELECT id, structured_formula,
  CASE WHEN regexp_matches(structured_formula, '[^\s\v]') THEN coalesce(defect, 'no_atoms') ELSE 'missing' END AS reason
FROM crystal_entries
LEFT JOIN formula_defects USING (structured_formula)
ANTI JOIN formula_amounts USING (structured_formula)
