-- Training membership and fold of each labelled valid call.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), b AS (
  SELECT contact_id,
         ((contact_id % 2147483647 * 1343714438 + 2018) % 2147483647) AS u
  FROM lab WHERE label IS NOT NULL)
SELECT contact_id, (u * u % 2147483647 % 10000) < 7000 AS is_train,
       CAST(CASE WHEN (u * u % 2147483647 % 10000) < 7000 THEN (u * u % 2147483647 % 10000) % 5 END AS INTEGER) AS fold
FROM b
