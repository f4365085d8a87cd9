-- Good export rows with dotted header names turned into underscores.
WITH d AS (
  SELECT file_name, line_no, line, string_split(line, ';') AS f FROM export_lines WHERE line_no > 1
), u AS (
  SELECT *, list_transform(f, lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS g FROM d
), c AS (
  SELECT *, CASE
      WHEN trim(line) = '' THEN 'blank'
      WHEN len(f) <> 21 THEN 'field_count'
      WHEN NOT (regexp_full_match(g[1], '-?[0-9]+') AND TRY_CAST(g[1] AS INTEGER) IS NOT NULL
            AND regexp_full_match(g[11], '-?[0-9]+') AND TRY_CAST(g[11] AS INTEGER) IS NOT NULL
            AND regexp_full_match(g[12], '-?[0-9]+') AND TRY_CAST(g[12] AS INTEGER) IS NOT NULL
            AND regexp_full_match(g[13], '-?[0-9]+') AND TRY_CAST(g[13] AS INTEGER) IS NOT NULL
            AND regexp_full_match(g[14], '-?[0-9]+') AND TRY_CAST(g[14] AS INTEGER) IS NOT NULL
            AND regexp_full_match(g[16], '-?[0-9]+\.[0-9]+') AND regexp_full_match(g[17], '-?[0-9]+\.[0-9]+')
            AND regexp_full_match(g[18], '-?[0-9]+\.[0-9]+') AND regexp_full_match(g[19], '-?[0-9]+\.[0-9]+')
            AND regexp_full_match(g[20], '-?[0-9]+\.[0-9]+')) THEN 'bad_number'
    END AS reason
  FROM u
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, TRY_CAST(g[1] AS INTEGER) AS age, g[2] AS job, g[3] AS marital,
       g[4] AS education, g[5] AS "default", g[6] AS housing, g[7] AS loan, g[8] AS contact, g[9] AS month,
       g[10] AS day_of_week, TRY_CAST(g[11] AS INTEGER) AS duration, TRY_CAST(g[12] AS INTEGER) AS campaign,
       TRY_CAST(g[13] AS INTEGER) AS pdays, TRY_CAST(g[14] AS INTEGER) AS previous, g[15] AS poutcome,
       TRY_CAST(g[16] AS DOUBLE) AS emp_var_rate, TRY_CAST(g[17] AS DOUBLE) AS cons_price_idx,
       TRY_CAST(g[18] AS DOUBLE) AS cons_conf_idx, TRY_CAST(g[19] AS DOUBLE) AS euribor3m,
       TRY_CAST(g[20] AS DOUBLE) AS nr_employed, g[21] AS y
FROM c WHERE reason IS NULL
