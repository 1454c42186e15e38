-- The bronze objects that hold a record, with their typed fields.
SELECT *, $typed_fields
FROM (
    SELECT *, $strict_object AS doc
    FROM (SELECT *, body AS text, split_part(object_key, '/', 1) AS asset_class FROM bronze_objects)
    WHERE asset_class IN ('stocks', 'crypto') AND ends_with(object_key, '.json')
)
