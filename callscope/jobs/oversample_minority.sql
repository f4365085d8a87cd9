-- Labelled valid calls repeated round(m / c) times by class.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), l AS (SELECT contact_id, label FROM lab WHERE label IS NOT NULL),
c AS (SELECT label, count(*) AS c FROM l GROUP BY label),
k AS (SELECT label, CAST(floor(max(c) OVER () / c + 0.5) AS INTEGER) AS copies FROM c)
SELECT l.contact_id, CAST(g.copy AS INTEGER) AS copy, l.label
FROM l JOIN k USING (label), LATERAL (SELECT unnest(range(1, k.copies + 1)) AS copy) g
