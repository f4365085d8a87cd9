-- The current call table a stream of load batches converges to: latest load per call.
SELECT * FROM campaign_calls
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
