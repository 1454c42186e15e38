SELECT poll_id, polled AS symbol, polled_at, count(broker_time) AS message_count,
       min(broker_time) AS first_broker_time, message_count > 0 AS delivered
FROM (SELECT poll_id, polled, polled_at FROM ($decoded_polls) WHERE asset_class = 'stocks')
LEFT JOIN (
    SELECT DISTINCT asset, ts, broker_time, msg_partition, msg_offset
    FROM ($decoded_messages)
    WHERE asset_class = 'stocks'
) ON asset = polled AND ts = floor(epoch(polled_at))::BIGINT
 AND abs(epoch_us(broker_time) - epoch_us(polled_at)) <= 300000000
GROUP BY poll_id, polled, polled_at
