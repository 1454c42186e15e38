SELECT after_run, symbol, max(fetched_at) AS fetched_at, arg_max(current_price, fetched_at) AS current_price
FROM (
    SELECT unnest([1, 2]) AS after_run, * FROM ($early_stock_quotes)
    UNION ALL
    SELECT 3, * FROM ($first_stock_quotes)
)
GROUP BY after_run, symbol
