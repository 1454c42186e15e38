SELECT DISTINCT asset_class || '-quotes' AS topic, msg_partition, msg_offset, broker_time, reason, payload
FROM ($decoded_messages)
WHERE reason IS NOT NULL
