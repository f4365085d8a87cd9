-- Counts of marital, month, job and education among subscribers.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT feature, value, count(*) AS n FROM (
  SELECT unnest(['marital','month','job','education']) AS feature, unnest([marital, month, job, education]) AS value
  FROM lab WHERE label = 1.0)
GROUP BY feature, value
