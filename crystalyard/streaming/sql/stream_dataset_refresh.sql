-- uses: enrich_hits
SELECT id, collection_code, structured_formula, reduced_formula, count(*) AS n_hits
FROM enrich_hits
WHERE fate = 'kept'
GROUP BY ALL
