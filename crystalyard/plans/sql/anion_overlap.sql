-- uses: search_hits
WITH sets AS (
  SELECT *, count(*) OVER (PARTITION BY anion) AS n FROM (SELECT DISTINCT anion, id FROM search_hits)
)
SELECT a.anion AS anion_a, b.anion AS anion_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
  count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.id = b.id AND a.anion < b.anion
GROUP BY a.anion, b.anion, a.n, b.n
