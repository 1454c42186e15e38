-- Per name and time, the valid message that reached the broker first.
SELECT * FROM ($valid_messages)
QUALIFY row_number() OVER (
    PARTITION BY asset_class, asset, ts ORDER BY broker_time, msg_partition, msg_offset
) = 1
