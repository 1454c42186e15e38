WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS deliveries,
           msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS skipped
    FROM (
        SELECT 'stocks-quotes' AS topic, * FROM stock_messages
        UNION ALL
        SELECT 'crypto-quotes', * FROM crypto_messages
    )
    GROUP BY topic, msg_partition, msg_offset
)
SELECT topic, msg_partition, count(*) AS message_count, sum(deliveries - 1)::BIGINT AS redelivered_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gap_count, coalesce(sum(skipped), 0)::BIGINT AS missing_count,
       coalesce(max(skipped), 0) AS largest_gap
FROM offsets
GROUP BY topic, msg_partition
