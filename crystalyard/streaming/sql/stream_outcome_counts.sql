-- uses: response_outcomes
SELECT hour_start, kind, outcome, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY hour_start, kind) AS share
FROM (SELECT *, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start FROM response_outcomes)
GROUP BY hour_start, kind, outcome
