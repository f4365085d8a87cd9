WITH latest AS (
    SELECT contact_id, campaign_id, agent_note
    FROM campaign_calls
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), notes AS (
    SELECT campaign_id, agent_note,
           string_split(trim(regexp_replace(lower(agent_note), '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS w
    FROM latest
), flags AS (
    SELECT campaign_id, agent_note,
           coalesce(list_contains(w, 'callback') OR (' ' || array_to_string(w, ' ') || ' ') LIKE '% call back %', false) AS callback,
           coalesce((' ' || array_to_string(w, ' ')) LIKE '% complain%', false) AS complaint,
           coalesce(list_has_any(w, ['elsewhere', 'competitor', 'competitors']), false) AS competitor
    FROM notes
)
SELECT campaign_id, count(*) AS n_calls, count(agent_note) AS n_notes,
       count(*) FILTER (callback) AS n_callback, count(*) FILTER (complaint) AS n_complaint,
       count(*) FILTER (competitor) AS n_competitor,
       count(*) FILTER (callback OR complaint OR competitor) AS n_flagged
FROM flags
GROUP BY campaign_id
