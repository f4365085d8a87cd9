-- Valid calls outside their campaign window by more than a day, or of an unknown campaign.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT v.contact_id, v.campaign_id, CAST(v.call_ts AS DATE) AS call_date,
       CASE WHEN c.campaign_id IS NULL THEN 'unknown_campaign'
            WHEN CAST(v.call_ts AS DATE) < c.starts_on - INTERVAL 1 DAY THEN 'before_start'
            ELSE 'after_end' END AS reason
FROM valid v LEFT JOIN campaigns c ON c.campaign_id = v.campaign_id
WHERE c.campaign_id IS NULL OR CAST(v.call_ts AS DATE) < c.starts_on - INTERVAL 1 DAY
   OR CAST(v.call_ts AS DATE) > c.ends_on + INTERVAL 1 DAY
