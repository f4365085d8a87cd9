-- Gaussian kernel density of the five indicators on 200 points from min - 3h to max + 3h.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), numeric_long AS (
  SELECT contact_id, feature, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v FROM (
    SELECT contact_id,
           unnest(['emp_var_rate','cons_price_idx','cons_conf_idx','euribor3m','nr_employed']) AS feature,
           unnest([emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed]) AS raw
    FROM valid)
),
u AS (SELECT feature, v FROM numeric_long WHERE v IS NOT NULL),
s AS (SELECT feature, count(v) AS n, stddev_samp(v) * pow(CAST(count(v) AS DOUBLE), -0.2) AS h,
             min(v) AS mn, max(v) AS mx FROM u GROUP BY feature),
ok AS (SELECT feature, n, h, mn - 3 * h AS g0, ((mx + 3 * h) - (mn - 3 * h)) / 199 AS step
       FROM s WHERE n >= 2 AND h > 0),
vc AS (SELECT feature, v, count(*) AS cnt FROM u GROUP BY feature, v),
g AS (SELECT feature, n, h, g0, step, unnest(range(0, 200)) AS point FROM ok)
SELECT g.feature, CAST(g.point AS INTEGER) AS point, g.g0 + g.point * g.step AS x,
       sum(vc.cnt * exp(-pow(((g.g0 + g.point * g.step) - vc.v) / g.h, 2) / 2.0))
         / (any_value(g.n) * any_value(g.h) * sqrt(2 * pi())) AS density
FROM g JOIN vc ON vc.feature = g.feature
GROUP BY g.feature, g.point, g.g0, g.step
