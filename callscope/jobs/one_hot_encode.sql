-- Block width and hot slot per labelled valid call and categorical predictor.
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
), counts AS (
  SELECT feature, value, count(*) AS n FROM cat_long WHERE label IS NOT NULL AND value IS NOT NULL GROUP BY feature, value),
levels AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS idx,
         count(*) OVER (PARTITION BY feature) - 1 AS width
  FROM counts),
rows AS (
  SELECT unnest(['job','marital','education','default','housing','loan','contact','month','day_of_week','poutcome']) AS feature,
         unnest([job, marital, education, "default", housing, loan, contact, month, day_of_week, poutcome]) AS value,
         contact_id
  FROM lab WHERE label IS NOT NULL)
SELECT r.contact_id, r.feature, CAST(w.width AS INTEGER) AS width,
       CAST(CASE WHEN l.idx < w.width THEN l.idx END AS INTEGER) AS hot_slot
FROM rows r
JOIN (SELECT DISTINCT feature, width FROM levels) w ON w.feature = r.feature
LEFT JOIN levels l ON l.feature = r.feature AND l.value = r.value
