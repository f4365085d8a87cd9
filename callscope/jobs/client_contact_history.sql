-- Per client: calls, campaigns, first and last call, ever subscribed, total duration.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT client_id, count(*) AS n_calls, count(DISTINCT campaign_id) AS n_campaigns, min(call_ts) AS first_call,
       max(call_ts) AS last_call, coalesce(bool_or(label = 1.0), false) AS ever_yes,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM lab GROUP BY client_id
