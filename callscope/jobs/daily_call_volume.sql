-- Per call day: calls, labelled calls, subscriptions and total duration.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT CAST(call_ts AS DATE) AS call_date, count(*) AS n_calls, count(label) AS n_labelled,
       count(*) FILTER (WHERE label = 1.0) AS n_yes, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM lab GROUP BY 1
