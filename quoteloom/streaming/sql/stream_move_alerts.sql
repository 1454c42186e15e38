SELECT symbol, (market_timestamp AT TIME ZONE 'UTC')::DATE AS market_day,
       CASE WHEN change_percent > 0 THEN 'up' ELSE 'down' END AS direction,
       fetched_at, current_price, change_percent
FROM ($valid_messages)
WHERE asset_class = 'stocks' AND market_timestamp IS NOT NULL AND abs(change_percent) >= 5
QUALIFY row_number() OVER (
    PARTITION BY symbol, market_day, direction ORDER BY broker_time, msg_partition, msg_offset
) = 1
