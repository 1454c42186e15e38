SELECT 'crypto/' || name || '/' || second || '.json' AS object_key, name AS crypto, second AS ts,
       broker_time, payload AS body
FROM (
    SELECT *, coalesce(asset, 'None') AS name, coalesce(ts, floor(epoch(broker_time))::BIGINT) AS second
    FROM ($decoded_messages)
    WHERE asset_class = 'crypto' AND doc IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY name, second ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC
) = 1
