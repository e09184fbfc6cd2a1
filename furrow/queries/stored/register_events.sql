-- The starting register, as upserts without a time, and the valid changes to it.
SELECT
    NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, 'upsert' AS change_type,
    * EXCLUDE (src_row)
FROM clean_farms
WHERE farm_id IS NOT NULL
UNION
SELECT
    change_id, changed_at, change_type, farm_id,
    CASE WHEN region NOT IN (FROM missing_tokens) THEN region END,
    CASE WHEN crop_type NOT IN (FROM missing_tokens) THEN crop_type END,
    TRY_CAST(regexp_extract(area_hectares, '^[+-]?\d{1,9}$') AS BIGINT),
    CASE WHEN owner_name NOT IN (FROM missing_tokens) THEN owner_name END,
    CASE
        WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
        THEN TRY_CAST(start_date AS DATE)
    END
FROM farm_updates
WHERE change_type IN ('upsert', 'delete') AND farm_id NOT IN (FROM missing_tokens)
