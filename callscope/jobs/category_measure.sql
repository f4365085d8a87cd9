-- Per stored month: calls, max, total and mean contacts.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT month, count(*) AS n, max(campaign) AS max, CAST(sum(campaign) AS BIGINT) AS total, avg(campaign) AS mean
FROM valid GROUP BY month
