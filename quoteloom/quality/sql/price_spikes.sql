SELECT symbol, fetched_at, current_price, median(current_price) OVER around AS neighbour_median,
       (count(current_price) OVER around)::INT AS neighbour_count
FROM ($first_stock_quotes)
WINDOW around AS (
    PARTITION BY symbol ORDER BY fetched_at ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY neighbour_count >= 4 AND abs(current_price - neighbour_median) > 0.2::DOUBLE * abs(neighbour_median)
