-- Numeric fields of export data lines with 21 fields; malformed numbers become null.
WITH d AS (
  SELECT file_name, line_no, line, string_split(line, ';') AS f FROM export_lines WHERE line_no > 1
), u AS (
  SELECT *, list_transform(f, lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS g FROM d WHERE len(f) = 21
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN regexp_full_match(g[1], '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS INTEGER) END AS age,
       CASE WHEN regexp_full_match(g[11], '[+-]?[0-9]+') THEN TRY_CAST(g[11] AS INTEGER) END AS duration,
       CASE WHEN regexp_full_match(g[12], '[+-]?[0-9]+') THEN TRY_CAST(g[12] AS INTEGER) END AS campaign,
       CASE WHEN regexp_full_match(g[13], '[+-]?[0-9]+') THEN TRY_CAST(g[13] AS INTEGER) END AS pdays,
       CASE WHEN regexp_full_match(g[14], '[+-]?[0-9]+') THEN TRY_CAST(g[14] AS INTEGER) END AS previous,
       CASE WHEN regexp_full_match(g[16], '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(g[16] AS DOUBLE) END AS emp_var_rate,
       CASE WHEN regexp_full_match(g[17], '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(g[17] AS DOUBLE) END AS cons_price_idx,
       CASE WHEN regexp_full_match(g[18], '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(g[18] AS DOUBLE) END AS cons_conf_idx,
       CASE WHEN regexp_full_match(g[19], '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(g[19] AS DOUBLE) END AS euribor3m,
       CASE WHEN regexp_full_match(g[20], '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(g[20] AS DOUBLE) END AS nr_employed,
       g[21] AS y
FROM u
