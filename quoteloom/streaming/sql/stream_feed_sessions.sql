WITH polls AS (
    SELECT symbol, ts, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS pause
    FROM ($first_messages)
    WHERE asset_class = 'stocks'
)
SELECT symbol, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts)) AS session_end,
       count(*) AS poll_count
FROM (SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY symbol ORDER BY ts) AS session FROM polls)
GROUP BY symbol, session
