-- Value counts of each categorical predictor of valid calls, ranked.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), cat_long AS (
  SELECT unnest(['job','marital','education','default','housing','loan','contact','month','day_of_week','poutcome']) AS feature,
         unnest([job, marital, education, "default", housing, loan, contact, month, day_of_week, poutcome]) AS value,
         label
  FROM lab
), counts AS (SELECT feature, value, count(*) AS n FROM cat_long GROUP BY feature, value)
SELECT feature, value, n,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
