-- Box statistics of duration per stored job and outcome, exclusive quartiles, Tukey whiskers.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
),
g AS (SELECT job, y, list_sort(list(duration)) AS l, count(*) AS n FROM valid WHERE duration IS NOT NULL GROUP BY job, y),
q AS (SELECT job, y, n, l, greatest(n // 2, 1) AS m FROM g),
k AS (SELECT job, y, n, l,
             (l[CAST(floor((m - 1) / 2) AS BIGINT) + 1] + l[CAST(ceil((m - 1) / 2) AS BIGINT) + 1]) / 2.0 AS q1,
             (l[CAST(floor((n - 1) / 2) AS BIGINT) + 1] + l[CAST(ceil((n - 1) / 2) AS BIGINT) + 1]) / 2.0 AS median,
             (l[n - m + CAST(floor((m - 1) / 2) AS BIGINT) + 1] + l[n - m + CAST(ceil((m - 1) / 2) AS BIGINT) + 1]) / 2.0 AS q3
      FROM q)
SELECT job, y, n, q1, median, q3,
       list_min(list_filter(l, lambda x: x >= q1 - 1.5 * (q3 - q1))) AS whisker_lo,
       list_max(list_filter(l, lambda x: x <= q3 + 1.5 * (q3 - q1))) AS whisker_hi
FROM k
