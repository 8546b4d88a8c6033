-- Each search answer once, with the text of its first idnums element, or null without a closed one.
WITH opened AS (
  SELECT DISTINCT *, regexp_extract(body, '(?s)<(?:[\w.-]+:)?idnums(?:[\s/>].*|$)') AS rest
  FROM search_responses
), past_attributes AS (
  SELECT *, regexp_replace(rest, '^<[^\s/>]+(?:\s+[\w:]+=(?:"[^"]*"|''[^'']*''))*\s*', '') AS tail
  FROM opened
)
SELECT *, coalesce(status = 200 AND contains(content_type, 'application/xml'), false) AS accepted,
  CASE
    WHEN starts_with(tail, '/>') THEN ''
    WHEN regexp_matches(tail, '^>[^<]*</(?:[\w.-]+:)?idnums\s*>') THEN regexp_extract(tail, '^>([^<]*)', 1)
  END AS text
FROM past_attributes
