-- Valid calls whose duration lies outside the Tukey fences of their job and outcome group.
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
k AS (SELECT job, y,
             (l[CAST(floor((m - 1) / 2) AS BIGINT) + 1] + l[CAST(ceil((m - 1) / 2) AS BIGINT) + 1]) / 2.0 AS q1,
             (l[n - m + CAST(floor((m - 1) / 2) AS BIGINT) + 1] + l[n - m + CAST(ceil((m - 1) / 2) AS BIGINT) + 1]) / 2.0 AS q3
      FROM q)
SELECT v.contact_id, v.job, v.y, v.duration,
       CASE WHEN v.duration < k.q1 - 1.5 * (k.q3 - k.q1) THEN 'low' ELSE 'high' END AS side
FROM valid v JOIN k ON v.job IS NOT DISTINCT FROM k.job AND v.y IS NOT DISTINCT FROM k.y
WHERE v.duration IS NOT NULL
  AND (v.duration < k.q1 - 1.5 * (k.q3 - k.q1) OR v.duration > k.q3 + 1.5 * (k.q3 - k.q1))
