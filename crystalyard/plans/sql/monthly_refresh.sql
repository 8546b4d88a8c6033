-- An ID is pending up to and including the first month that both finds it and delivers its CIF.
-- uses: dated_hits, attach_ids, structure_downloads, ledger_scan, formula_spellings
WITH hits AS (
  SELECT id, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS harvest_month
  FROM dated_hits ANTI JOIN ledger_scan USING (id)
), recorded AS (
  SELECT id, min(harvest_month) AS recorded_in
  FROM hits SEMI JOIN (
    SELECT id, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS harvest_month FROM structure_downloads
  ) USING (id, harvest_month)
  GROUP BY id
), observed AS (
  SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS harvest_month
  FROM attach_ids
  QUALIFY row_number() OVER (PARTITION BY id, harvest_month ORDER BY received_at DESC, chunk_id DESC, pos DESC) = 1
)
SELECT id, collection_code, structured_formula, reduced_formula, harvest_month
FROM hits
JOIN observed USING (id, harvest_month)
JOIN formula_spellings USING (structured_formula)
LEFT JOIN recorded USING (id)
WHERE recorded_in IS NULL OR harvest_month <= recorded_in
QUALIFY harvest_month = max(harvest_month) OVER (PARTITION BY id)
