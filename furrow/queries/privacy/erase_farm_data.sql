WITH stored_rows AS (
    SELECT 'raw' AS table_name, received_at::DATE AS date, farm_id FROM sensor_readings
    UNION ALL SELECT 'cleansed', reading_ts::DATE, farm_id FROM clean_readings
    UNION ALL SELECT 'curated', date, farm_id FROM daily_metrics
    UNION ALL SELECT 'farms', NULL, farm_id FROM farms
    UNION ALL SELECT 'farm_updates', NULL, farm_id FROM farm_updates
), spellings AS (
    SELECT DISTINCT
        farm_id,
        lower(regexp_replace(farm_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS loose
    FROM stored_rows
    ANTI JOIN farm_register_upsert USING (farm_id)
    WHERE farm_id NOT IN (FROM missing_tokens)
), erased AS (
    SELECT farm_id, true AS goes
    FROM spellings
    WHERE loose IN (SELECT loose FROM spellings SEMI JOIN register_events USING (farm_id))
)
SELECT table_name, date, count(goes) AS rows_erased, count(*) - count(goes) AS rows_kept
FROM stored_rows
LEFT JOIN erased USING (farm_id)
GROUP BY ALL
