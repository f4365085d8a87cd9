-- Labelled calls, subscriptions and response rate per stored job value.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT job, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS n_yes,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS response_rate
FROM lab WHERE label IS NOT NULL GROUP BY job
