SELECT
    table_name, column_name,
    cell AS spelling,
    first(cell) OVER (
        PARTITION BY
            column_name,
            lower(regexp_replace(cell, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
        ORDER BY count(*) DESC, cell
    ) AS usual_spelling,
    count(*) AS row_count
FROM raw_cells
WHERE cell IS NOT NULL AND CASE table_name
    WHEN 'farms' THEN column_name IN ('region', 'crop_type')
    ELSE column_name IN ('farm_id', 'sensor_type')
END
GROUP BY table_name, column_name, cell
QUALIFY spelling <> usual_spelling
