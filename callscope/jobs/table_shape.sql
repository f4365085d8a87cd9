-- Stored rows and columns of the call table.
SELECT count(*) AS n_rows, CAST(27 AS INTEGER) AS n_cols FROM campaign_calls
