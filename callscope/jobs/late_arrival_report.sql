-- Per campaign: stored rows, rows loaded over 48 hours after the call, and the longest delay in hours.
SELECT campaign_id, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(call_ts)) / 3.6e9 > 48) AS n_late,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(call_ts)) / 3.6e9 > 48) / count(*) AS late_share,
       max((epoch_us(loaded_at) - epoch_us(call_ts)) / 3.6e9) AS max_delay_hours
FROM campaign_calls GROUP BY campaign_id
