-- Ten-bin equal-width histogram of every numeric predictor, empty bins included.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), numeric_long AS (
  SELECT contact_id, feature, pos, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v FROM (
    SELECT contact_id,
           unnest(['age','duration','campaign','pdays','previous','emp_var_rate','cons_price_idx',
                   'cons_conf_idx','euribor3m','nr_employed']) AS feature,
           unnest(range(0, 10)) AS pos,
           unnest([CAST(age AS DOUBLE), CAST(duration AS DOUBLE), CAST(campaign AS DOUBLE), CAST(pdays AS DOUBLE),
                   CAST(previous AS DOUBLE), emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed]) AS raw
    FROM valid)
),
s AS (SELECT feature, min(v) AS mn, max(v) AS mx FROM numeric_long WHERE v IS NOT NULL GROUP BY feature),
r AS (SELECT feature, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM s),
b AS (SELECT feature, CAST(least(floor((v - lo) * 10 / (hi - lo)), 9) AS INTEGER) AS bin
      FROM numeric_long JOIN r USING (feature) WHERE v IS NOT NULL),
c AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY feature, bin),
g AS (SELECT feature, lo, hi, unnest(range(0, 10)) AS bin FROM r)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * ((g.hi - g.lo) / 10) AS lo,
       CASE WHEN g.bin = 9 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10) END AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.feature = g.feature AND c.bin = g.bin
