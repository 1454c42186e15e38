WITH falls AS (
    SELECT symbol, fetched_at, current_price,
           max(current_price) OVER (PARTITION BY symbol ORDER BY fetched_at) AS peak,
           1 - current_price / peak AS drawdown
    FROM ($first_stock_quotes)
    WHERE current_price > 0
),
troughs AS (
    SELECT * FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, fetched_at) = 1
)
SELECT symbol, max(falls.drawdown) AS max_drawdown,
       min(falls.fetched_at) FILTER (falls.current_price = troughs.peak) AS peak_time,
       troughs.peak AS peak_price, troughs.fetched_at AS trough_time, troughs.current_price AS trough_price,
       min(falls.fetched_at) FILTER (falls.fetched_at > troughs.fetched_at AND falls.current_price >= troughs.peak)
           AS recovery_time
FROM falls LEFT JOIN troughs USING (symbol)
GROUP BY ALL
