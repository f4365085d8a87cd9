-- Each campaign's valid calls against its target.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
),
per AS (SELECT campaign_id, count(*) AS n FROM valid GROUP BY campaign_id)
SELECT c.campaign_id, c.target_calls, CAST(coalesce(p.n, 0) AS BIGINT) AS n_calls,
       CASE WHEN c.target_calls > 0 THEN coalesce(p.n, 0) / c.target_calls END AS attainment,
       CAST(c.ends_on - c.starts_on + 1 AS INTEGER) AS days
FROM campaigns c LEFT JOIN per p USING (campaign_id)
