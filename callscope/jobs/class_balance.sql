-- Valid calls per stored outcome and share.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT y, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM valid GROUP BY y
