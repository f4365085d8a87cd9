-- Response rate by the number of the client's earlier valid calls (10 and more pooled).
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), p AS (
  SELECT *, rank() OVER (PARTITION BY client_id ORDER BY call_ts) - 1 AS prior FROM lab
)
SELECT CAST(least(prior, 10) AS INTEGER) AS prior_calls, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS n_yes,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS response_rate
FROM p WHERE label IS NOT NULL GROUP BY 1
