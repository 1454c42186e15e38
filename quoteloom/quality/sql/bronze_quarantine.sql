SELECT object_key, asset_class, reason, last_modified, body
FROM ($decoded_objects)
WHERE reason IS NOT NULL
