-- Per name and time, the valid bronze object that was written first.
SELECT * FROM ($decoded_objects) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY asset_class, asset, ts ORDER BY last_modified, object_key) = 1
