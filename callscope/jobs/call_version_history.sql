-- Every version once, with the load that replaced it.
SELECT *, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM campaign_calls)
WINDOW w AS (PARTITION BY contact_id ORDER BY loaded_at)
