-- The silence events of messages that all lie well before now, so that every asset ends silent.
WITH signs AS (
    SELECT asset_class, asset, broker_time AS last_seen, last_seen + INTERVAL 900 SECOND AS due,
           lead(broker_time) OVER (PARTITION BY asset_class, asset ORDER BY broker_time) AS back
    FROM ($decoded_messages)
    WHERE asset IS NOT NULL
)
SELECT *, (epoch_ms(event_time) - epoch_ms(last_seen)) / 1000 AS silent_seconds
FROM (
    SELECT asset_class, asset, 'raised' AS event, last_seen, due AS event_time
    FROM signs WHERE back IS NULL OR back > due
    UNION ALL
    SELECT asset_class, asset, 'cleared', last_seen, back FROM signs WHERE back > due
)
