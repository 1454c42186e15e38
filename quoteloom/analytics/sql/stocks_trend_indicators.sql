WITH RECURSIVE days AS MATERIALIZED (
    SELECT symbol, market_day, close_price, row_number() OVER latest AS n,
           CASE WHEN n >= 12 THEN avg(close_price) OVER latest END AS mean_12,
           mean_12 - 2 * stddev_pop(close_price) OVER latest AS band_low,
           mean_12 + 2 * stddev_pop(close_price) OVER latest AS band_high
    FROM ($stock_closes)
    WINDOW latest AS (PARTITION BY symbol ORDER BY market_day ROWS 11 PRECEDING)
),
means (symbol, n, ema_12, ema_26, macd, macd_signal) AS (
    SELECT symbol, n, close_price, close_price, 0::DOUBLE, 0::DOUBLE FROM days WHERE n = 1
    UNION ALL
    SELECT days.symbol, days.n, ema_12 + 2 / 13 * (close_price - ema_12) AS fast,
           ema_26 + 2 / 27 * (close_price - ema_26) AS slow, fast - slow,
           macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM means JOIN days ON days.symbol = means.symbol AND days.n = means.n + 1
)
SELECT * EXCLUDE (n) FROM days JOIN means USING (symbol, n)
