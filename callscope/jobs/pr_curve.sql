-- Precision and recall of call duration as a score, with the recall-0 start.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), sc AS (
  SELECT CAST(duration AS DOUBLE) AS score, count(*) FILTER (WHERE label = 1.0) AS pos,
         count(*) FILTER (WHERE label = 0.0) AS neg
  FROM lab WHERE label IS NOT NULL AND duration IS NOT NULL GROUP BY 1
), cum AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER () AS p, sum(neg) OVER () AS nn
  FROM sc
)
SELECT score AS threshold, tp / p AS recall, tp / (tp + fp) AS precision FROM cum WHERE p > 0
UNION ALL
SELECT NULL, 0.0, pos / (pos + neg) FROM cum WHERE p > 0 AND score = (SELECT max(score) FROM sc)
