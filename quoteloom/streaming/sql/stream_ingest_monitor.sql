SELECT asset_class || '-quotes' AS topic, to_timestamp(floor(epoch(broker_time) / 3600) * 3600) AS hour_start,
       count(*) AS message_count, count(*) FILTER (reason IS NULL) AS valid_count,
       count(*) FILTER (reason <> 'malformed') AS invalid_count,
       count(*) FILTER (reason = 'malformed') AS malformed_count,
       count(*) FILTER (reason IS NULL AND epoch_us(broker_time) - epoch_us(quote_time) > 60000000)
           AS delayed_count
FROM (
    SELECT DISTINCT asset_class, msg_partition, msg_offset, broker_time, reason, quote_time
    FROM ($decoded_messages)
)
GROUP BY topic, hour_start
