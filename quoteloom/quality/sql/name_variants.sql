WITH names AS (
    SELECT asset_class, asset, count(*) AS row_count, lower(trim(asset, ' ')) AS folded
    FROM ($raw_rows)
    GROUP BY asset_class, asset
),
usual AS (
    SELECT asset_class, folded, first(asset ORDER BY row_count DESC, asset) AS usual_name,
           max(row_count) AS usual_row_count
    FROM names
    GROUP BY asset_class, folded
)
SELECT * EXCLUDE (folded) FROM names JOIN usual USING (asset_class, folded)
WHERE asset <> usual_name
