-- Density of the consumer price index per stored marital status, with quartiles and mean.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
),
u AS (SELECT marital, CASE WHEN isnan(cons_price_idx) THEN NULL ELSE cons_price_idx END AS v FROM valid),
uu AS (SELECT marital, v FROM u WHERE v IS NOT NULL),
s AS (SELECT marital, count(v) AS n, stddev_samp(v) * pow(CAST(count(v) AS DOUBLE), -0.2) AS h, min(v) AS mn,
             max(v) AS mx, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3, avg(v) AS mean FROM uu GROUP BY marital),
ok AS (SELECT *, mn - 2 * h AS g0, ((mx + 2 * h) - (mn - 2 * h)) / 99 AS step FROM s WHERE n >= 2 AND h > 0),
vc AS (SELECT marital, v, count(*) AS cnt FROM uu GROUP BY marital, v),
g AS (SELECT *, unnest(range(0, 100)) AS point FROM ok)
SELECT g.marital, CAST(g.point AS INTEGER) AS point, g.g0 + g.point * g.step AS x,
       sum(vc.cnt * exp(-pow(((g.g0 + g.point * g.step) - vc.v) / g.h, 2) / 2.0))
         / (any_value(g.n) * any_value(g.h) * sqrt(2 * pi())) AS density,
       any_value(g.q1) AS q1, any_value(g.median) AS median, any_value(g.q3) AS q3, any_value(g.mean) AS mean
FROM g JOIN vc ON vc.marital IS NOT DISTINCT FROM g.marital
GROUP BY g.marital, g.point, g.g0, g.step
