-- The stock messages that a live stream sets aside, each once, with the reason.
SELECT DISTINCT msg_offset, msg_partition, broker_time, payload, reason
FROM ($decoded_messages)
WHERE asset_class = 'stocks' AND reason IS NOT NULL
