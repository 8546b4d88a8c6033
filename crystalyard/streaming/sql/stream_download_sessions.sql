-- uses: download_attempts
WITH pauses AS (
  SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER w) AS pause
  FROM download_attempts
  WINDOW w AS (PARTITION BY run_id ORDER BY received_at, response_id)
), numbered AS (
  SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY run_id ORDER BY received_at, response_id) AS stretch
  FROM pauses
)
SELECT run_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_responses,
  count(*) FILTER (status = 200) AS n_ok, coalesce(sum(n_bytes) FILTER (status = 200), 0)::BIGINT AS n_bytes
FROM numbered
GROUP BY run_id, stretch
