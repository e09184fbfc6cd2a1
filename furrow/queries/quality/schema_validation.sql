WITH counts AS (
    SELECT
        table_name, column_name,
        column_name = 'reading_id' OR (table_name = 'farms' AND column_name = 'farm_id') AS is_key,
        count(*) - count(cell) AS missing_count,
        CASE column_name
            WHEN 'reading_value'
                THEN count(cell) - (SELECT count(reading_value) FROM parse_readings)
            WHEN 'reading_ts' THEN count(cell) - (SELECT count(reading_ts) FROM parse_readings)
            WHEN 'area_hectares' THEN count(*) FILTER (NOT regexp_full_match(cell, '[+-]?\d{1,9}'))
            WHEN 'start_date' THEN count(cell) - count(TRY_CAST(cell AS DATE)) FILTER (
                regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001'
            )
            ELSE 0
        END AS malformed_count,
        count(cell) - count(DISTINCT cell) AS repeats
    FROM raw_cells
    GROUP BY table_name, column_name
)
SELECT
    table_name, column_name,
    is_key OR column_name IN ('reading_value', 'reading_ts') AS required,
    missing_count, malformed_count,
    CASE WHEN is_key THEN repeats ELSE 0 END AS repeated_count,
    malformed_count = 0 AND repeated_count = 0 AND (missing_count = 0 OR NOT required) AS passed
FROM counts
