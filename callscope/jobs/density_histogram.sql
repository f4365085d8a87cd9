-- Unit-area histograms of the five indicators, Freedman-Diaconis bins clamped to 1..50.
WITH valid AS (
  SELECT * FROM campaign_calls
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), lab AS (
  SELECT *, CASE lower(regexp_replace(y, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label
  FROM valid
), numeric_long AS (
  SELECT contact_id, feature, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v FROM (
    SELECT contact_id,
           unnest(['emp_var_rate','cons_price_idx','cons_conf_idx','euribor3m','nr_employed']) AS feature,
           unnest([emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed]) AS raw
    FROM valid)
),
s AS (SELECT feature, count(v) AS n, min(v) AS mn, max(v) AS mx,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
      FROM numeric_long WHERE v IS NOT NULL GROUP BY feature),
r AS (SELECT feature, n,
             CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
             CAST(least(greatest(CASE WHEN iqr > 0 THEN ceil((mx - mn) / (2.0 * iqr * pow(CAST(n AS DOUBLE), -1.0 / 3.0)))
                                      ELSE floor(sqrt(CAST(n AS DOUBLE))) END, 1), 50) AS INTEGER) AS bins
      FROM s),
b AS (SELECT feature, CAST(least(floor((v - lo) * bins / (hi - lo)), bins - 1) AS INTEGER) AS bin
      FROM numeric_long JOIN r USING (feature) WHERE v IS NOT NULL),
c AS (SELECT feature, bin, count(*) AS cnt FROM b GROUP BY feature, bin),
g AS (SELECT feature, n, lo, hi, bins, unnest(range(0, bins)) AS bin FROM r),
e AS (SELECT feature, n, bin, lo + bin * ((hi - lo) / bins) AS blo,
             CASE WHEN bin = bins - 1 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / bins) END AS bhi FROM g)
SELECT e.feature, CAST(e.bin AS INTEGER) AS bin, e.blo AS lo, e.bhi AS hi,
       coalesce(c.cnt, 0) / (e.n * (e.bhi - e.blo)) AS density
FROM e LEFT JOIN c ON c.feature = e.feature AND c.bin = e.bin
