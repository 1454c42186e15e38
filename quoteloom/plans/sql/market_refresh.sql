WITH silver AS (
    SELECT asset_class, asset, last_modified,
           (CASE asset_class WHEN 'stocks' THEN market_timestamp ELSE quote_time END
               AT TIME ZONE 'UTC')::DATE AS day
    FROM ($first_objects)
),
runs AS (
    SELECT *, day = max(day) OVER (PARTITION BY run, asset_class) AS on_latest_day,
           dense_rank() OVER (PARTITION BY run, asset_class, asset ORDER BY day DESC) AS recency
    FROM (
        SELECT 1 AS run, * FROM silver WHERE last_modified < TIMESTAMPTZ '2026-02-18 00:00:00+00'
        UNION ALL
        SELECT 2, * FROM silver
    )
    WHERE day IS NOT NULL
),
counts (table_name, row_count) AS (
    SELECT CASE asset_class WHEN 'stocks' THEN 'stock_quotes' ELSE 'crypto_quotes' END, count(*)
    FROM ($decoded_objects) WHERE reason IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'silver_' || asset_class, count(*) FROM silver GROUP BY ALL
    UNION ALL
    SELECT 'gold_' || asset_class || '_kpi', count(DISTINCT asset) FROM silver GROUP BY ALL
    UNION ALL
    SELECT 'gold_' || asset_class || '_treechart', count(DISTINCT asset)
    FROM runs WHERE on_latest_day GROUP BY ALL
    UNION ALL
    SELECT 'gold_stocks_candlestick', count(DISTINCT (asset, day))
    FROM runs WHERE asset_class = 'stocks' AND recency <= 12
)
SELECT table_name, coalesce(row_count, 0) AS row_count
FROM (
    VALUES ('stock_quotes'), ('crypto_quotes'), ('silver_stocks'), ('silver_crypto'),
           ('gold_stocks_kpi'), ('gold_crypto_kpi'), ('gold_stocks_treechart'),
           ('gold_crypto_treechart'), ('gold_stocks_candlestick')
) AS stored (table_name)
LEFT JOIN counts USING (table_name)
