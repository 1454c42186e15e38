-- What the packed files must hold. Their number is left out, as it depends on the file size.
SELECT asset_class, (last_modified AT TIME ZONE 'UTC')::DATE AS stored_day, count(*) AS object_count,
       sum(strlen(body))::BIGINT AS body_bytes, min(object_key) AS first_key, max(object_key) AS last_key
FROM ($decoded_objects)
GROUP BY ALL
