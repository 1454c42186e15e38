WITH days AS (
    SELECT symbol, market_day, max(current_price) AS high, min(current_price) AS low,
           first(current_price ORDER BY market_timestamp, fetched_at) AS opened,
           last(current_price ORDER BY market_timestamp, fetched_at) AS closed,
           first(prev_close ORDER BY market_timestamp, fetched_at) FILTER (prev_close > 0) AS reported
    FROM ($first_stock_quotes)
    WHERE current_price > 0 AND market_day IS NOT NULL
    GROUP BY symbol, market_day
),
ratios AS (
    SELECT *, reported / lag(closed) OVER history AS ratio, lag(opened / closed) OVER history AS level
    FROM days
    WINDOW history AS (PARTITION BY symbol ORDER BY market_day)
),
fits AS (
    SELECT symbol, market_day, round(smaller * greatest(ratio, 1 / ratio)) AS larger,
           CASE WHEN ratio > 1 THEN larger / smaller ELSE smaller / larger END AS nearest
    FROM ratios, range(1, 5) AS sides(smaller)
    WHERE larger > smaller AND (larger <= 7 OR smaller = 1)
      AND abs(ratio - nearest) <= 0.05::DOUBLE / smaller * nearest
    QUALIFY smaller = min(smaller) OVER (PARTITION BY symbol, market_day)
),
splits AS (
    SELECT *, CASE WHEN level BETWEEN 0.75 AND 1.5 AND abs(level - 1) < abs(level - nearest)
                   THEN nearest END AS split_factor
    FROM ratios LEFT JOIN fits USING (symbol, market_day)
),
factors AS (
    SELECT *, (
        SELECT coalesce(product(split_factor), 1) FROM splits AS later
        WHERE later.symbol = own.symbol AND later.market_day > own.market_day
    ) AS price_factor
    FROM splits AS own
)
SELECT symbol, market_day, opened * price_factor AS candle_open, high * price_factor AS candle_high,
       low * price_factor AS candle_low, closed * price_factor AS candle_close,
       split_factor, price_factor
FROM factors
