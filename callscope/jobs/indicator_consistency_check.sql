-- Months where an indicator does not have exactly one usable value, or has missing cells.
WITH l AS (
  SELECT CAST(date_trunc('month', call_ts) AS DATE) AS month_start,
         unnest(['emp_var_rate', 'cons_price_idx', 'cons_conf_idx', 'euribor3m', 'nr_employed']) AS feature,
         unnest([emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed]) AS v
  FROM campaign_calls
), a AS (
  SELECT feature, month_start, count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS n_values,
         count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing
  FROM l GROUP BY feature, month_start
)
SELECT feature, month_start, n_values, n_missing FROM a WHERE n_values <> 1 OR n_missing > 0
