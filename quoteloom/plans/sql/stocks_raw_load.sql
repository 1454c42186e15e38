SELECT object_key, symbol, current_price, change_amount, change_percent, day_high, day_low, day_open,
       prev_close, market_timestamp, fetched_at
FROM ($decoded_objects)
WHERE asset_class = 'stocks' AND reason IS NULL
