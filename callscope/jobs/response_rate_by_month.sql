-- Monthly calls, labelled calls, subscriptions and response rate.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT CAST(date_trunc('month', call_ts) AS DATE) AS month_start, count(*) AS n_calls, count(label) AS n_labelled,
       count(*) FILTER (WHERE label = 1.0) AS n_yes,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1.0) / count(label) END AS response_rate
FROM lab GROUP BY 1
