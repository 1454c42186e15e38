WITH bronze AS (
    SELECT asset_class, polled, price, quote_time,
           coalesce(CASE asset_class WHEN 'crypto' THEN ts END, floor(epoch(polled_at))::BIGINT) AS second
    FROM ($decoded_polls)
    QUALIFY row_number() OVER (
        PARTITION BY asset_class, polled, second ORDER BY polled_at DESC, poll_id DESC
    ) = 1
)
SELECT asset_class, polled AS asset, count(*) AS silver_count, to_timestamp(max(second)) AS quote_time,
       CASE asset_class WHEN 'stocks' THEN arg_max(price, second)
            ELSE round(arg_max(price, second)::VARCHAR::DECIMAL(38, 20), 5)::VARCHAR::DOUBLE
       END AS current_price
FROM bronze
WHERE price <> 0 AND (asset_class = 'stocks' OR bronze.quote_time IS NOT NULL)
GROUP BY asset_class, polled
