-- Pearson correlation of every ordered pair of numeric predictors over pairwise usable rows.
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
p AS (SELECT x.feature AS feature_x, y.feature AS feature_y, x.v AS xv, y.v AS yv
      FROM numeric_long x JOIN numeric_long y ON x.contact_id = y.contact_id),
m AS (SELECT feature_x, feature_y, regr_count(yv, xv) AS n, regr_sxx(yv, xv) AS sxx, regr_syy(yv, xv) AS syy,
             regr_sxy(yv, xv) AS sxy FROM p GROUP BY feature_x, feature_y)
SELECT feature_x, feature_y, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
         CASE WHEN feature_x = feature_y THEN 1.0 ELSE greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) END
       END AS r
FROM m
