-- Education ordinal of each valid call.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
)
SELECT contact_id, education,
       CAST(CASE education WHEN 'illiterate' THEN 1 WHEN 'basic.4y' THEN 2 WHEN 'basic.6y' THEN 3 WHEN 'basic.9y' THEN 4
            WHEN 'high.school' THEN 5 WHEN 'professional.course' THEN 6 WHEN 'university.degree' THEN 7 ELSE 0 END
            AS INTEGER) AS education_group
FROM valid
