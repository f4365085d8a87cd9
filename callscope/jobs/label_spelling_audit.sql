-- Every stored spelling of the outcome.
SELECT y, count(*) AS n, lower(regexp_replace(y, '^\s+|\s+$', '', 'g')) AS normalised,
       coalesce(lower(regexp_replace(y, '^\s+|\s+$', '', 'g')) IN ('yes', 'no'), false) AS valid
FROM campaign_calls GROUP BY y
