-- The KPI cards of the relation `quotes`.
SELECT symbol, fetched_at, current_price, change_amount, change_percent
FROM ($conformed_stocks)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) = 1
