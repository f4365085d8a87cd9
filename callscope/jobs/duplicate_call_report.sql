-- Calls stored more than once, with versions, load span and whether the outcome changed.
WITH n AS (
  SELECT contact_id, loaded_at, lower(regexp_replace(y, '^\s+|\s+$', '', 'g')) AS o FROM campaign_calls
)
SELECT contact_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded,
       CASE WHEN arg_min_null(o, loaded_at) IS NOT NULL AND arg_max_null(o, loaded_at) IS NOT NULL
            THEN arg_min_null(o, loaded_at) <> arg_max_null(o, loaded_at) END AS y_changed
FROM n GROUP BY contact_id HAVING count(*) > 1
