-- uses: dated_hits, ledger_scan
SELECT id, count(*) AS n_hits, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM dated_hits ANTI JOIN ledger_scan USING (id)
GROUP BY id
