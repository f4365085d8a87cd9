-- Missing values per stored column: null, NaN, empty text or text containing a null token.
SELECT unnest(['contact_id', 'client_id', 'campaign_id', 'call_ts', 'loaded_at', 'age', 'job', 'marital', 'education', 'default', 'housing', 'loan', 'contact', 'month', 'day_of_week', 'duration', 'campaign', 'pdays', 'previous', 'poutcome', 'emp_var_rate', 'cons_price_idx', 'cons_conf_idx', 'euribor3m', 'nr_employed', 'y', 'agent_note']) AS feature,
       unnest([count(*) FILTER (WHERE "contact_id" IS NULL),
        count(*) FILTER (WHERE "client_id" IS NULL),
        count(*) FILTER (WHERE "campaign_id" IS NULL),
        count(*) FILTER (WHERE "call_ts" IS NULL),
        count(*) FILTER (WHERE "loaded_at" IS NULL),
        count(*) FILTER (WHERE "age" IS NULL),
        count(*) FILTER (WHERE "job" IS NULL OR "job" = '' OR contains("job", 'None') OR contains("job", 'NULL')),
        count(*) FILTER (WHERE "marital" IS NULL OR "marital" = '' OR contains("marital", 'None') OR contains("marital", 'NULL')),
        count(*) FILTER (WHERE "education" IS NULL OR "education" = '' OR contains("education", 'None') OR contains("education", 'NULL')),
        count(*) FILTER (WHERE "default" IS NULL OR "default" = '' OR contains("default", 'None') OR contains("default", 'NULL')),
        count(*) FILTER (WHERE "housing" IS NULL OR "housing" = '' OR contains("housing", 'None') OR contains("housing", 'NULL')),
        count(*) FILTER (WHERE "loan" IS NULL OR "loan" = '' OR contains("loan", 'None') OR contains("loan", 'NULL')),
        count(*) FILTER (WHERE "contact" IS NULL OR "contact" = '' OR contains("contact", 'None') OR contains("contact", 'NULL')),
        count(*) FILTER (WHERE "month" IS NULL OR "month" = '' OR contains("month", 'None') OR contains("month", 'NULL')),
        count(*) FILTER (WHERE "day_of_week" IS NULL OR "day_of_week" = '' OR contains("day_of_week", 'None') OR contains("day_of_week", 'NULL')),
        count(*) FILTER (WHERE "duration" IS NULL),
        count(*) FILTER (WHERE "campaign" IS NULL),
        count(*) FILTER (WHERE "pdays" IS NULL),
        count(*) FILTER (WHERE "previous" IS NULL),
        count(*) FILTER (WHERE "poutcome" IS NULL OR "poutcome" = '' OR contains("poutcome", 'None') OR contains("poutcome", 'NULL')),
        count(*) FILTER (WHERE "emp_var_rate" IS NULL OR isnan("emp_var_rate")),
        count(*) FILTER (WHERE "cons_price_idx" IS NULL OR isnan("cons_price_idx")),
        count(*) FILTER (WHERE "cons_conf_idx" IS NULL OR isnan("cons_conf_idx")),
        count(*) FILTER (WHERE "euribor3m" IS NULL OR isnan("euribor3m")),
        count(*) FILTER (WHERE "nr_employed" IS NULL OR isnan("nr_employed")),
        count(*) FILTER (WHERE "y" IS NULL OR "y" = '' OR contains("y", 'None') OR contains("y", 'NULL')),
        count(*) FILTER (WHERE "agent_note" IS NULL OR "agent_note" = '' OR contains("agent_note", 'None') OR contains("agent_note", 'NULL'))]) AS n_missing
FROM campaign_calls
