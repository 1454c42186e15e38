-- The silver form of the relation `quotes`.
SELECT symbol, current_price,
       round(day_high::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS day_high,
       round(day_low::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS day_low,
       round(day_open::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS day_open,
       round(prev_close::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS prev_close,
       change_amount,
       round(change_percent::VARCHAR::DECIMAL(38, 20), 4)::VARCHAR::DOUBLE AS change_percent,
       market_timestamp, fetched_at
FROM quotes
