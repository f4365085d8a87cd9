-- Calls per (contacts, duration, label) point.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT campaign, duration, label, count(*) AS n FROM lab
WHERE label IS NOT NULL AND duration IS NOT NULL GROUP BY campaign, duration, label
