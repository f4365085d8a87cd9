-- Counts on a 20 x 20 grid for every pair of numeric predictors.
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
b AS (SELECT contact_id, feature, pos, CAST(least(floor((v - lo) * 20 / (hi - lo)), 19) AS INTEGER) AS bin
      FROM numeric_long JOIN r USING (feature) WHERE v IS NOT NULL)
SELECT x.feature AS feature_x, y.feature AS feature_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS n
FROM b x JOIN b y ON x.contact_id = y.contact_id AND x.pos < y.pos
GROUP BY ALL
