-- Count, mean, sample stddev and range of each numeric predictor over values neither null nor NaN.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), numeric_long AS (
  SELECT feature, v FROM (
    SELECT unnest(['age','duration','campaign','pdays','previous','emp_var_rate','cons_price_idx',
                   'cons_conf_idx','euribor3m','nr_employed']) AS feature,
           unnest([CAST(age AS DOUBLE), CAST(duration AS DOUBLE), CAST(campaign AS DOUBLE), CAST(pdays AS DOUBLE),
                   CAST(previous AS DOUBLE), emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed]) AS raw
    FROM valid)
  CROSS JOIN LATERAL (SELECT CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v)
)
SELECT feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM numeric_long GROUP BY feature
