-- Spellings of job, marital, education and y that differ from their canonical form or are null tokens.
WITH l AS (
  SELECT unnest(['job', 'marital', 'education', 'y']) AS feature, unnest([job, marital, education, y]) AS value
  FROM campaign_calls
), c AS (
  SELECT feature, value, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS n
  FROM l WHERE value IS NOT NULL GROUP BY feature, value
)
SELECT feature, value, canonical, n FROM c
WHERE value <> canonical OR value = '' OR value IN ('NULL', 'None')
