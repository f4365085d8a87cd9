-- Numeric predictor columns of every stored row.
SELECT age, duration, campaign, pdays, previous, emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed
FROM campaign_calls
