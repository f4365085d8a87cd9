-- Exact AUC of call duration per campaign and overall (ties count half).
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
),
s AS (SELECT campaign_id, CAST(duration AS DOUBLE) AS score, label FROM lab
      WHERE label IS NOT NULL AND duration IS NOT NULL),
c AS (SELECT campaign_id, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
      FROM s GROUP BY GROUPING SETS ((campaign_id, score), (score))),
w AS (SELECT campaign_id, score, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY campaign_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)
SELECT campaign_id, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM w GROUP BY campaign_id
