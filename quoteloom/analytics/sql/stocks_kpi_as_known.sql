WITH quotes AS (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day FROM ($first_stock_quotes))
SELECT symbol, day::DATE AS as_of_day, max(fetched_at) AS fetched_at,
       arg_max(current_price, fetched_at) AS current_price
FROM (
    SELECT *, unnest(generate_series(load_day, (SELECT max(load_day) FROM quotes), INTERVAL 1 DAY)) AS day
    FROM quotes
)
GROUP BY symbol, day
