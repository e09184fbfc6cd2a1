WITH typed AS (
    SELECT
        src_row,
        CASE WHEN farm_id NOT IN (FROM missing_tokens) THEN farm_id END AS farm_id,
        CASE WHEN region NOT IN (FROM missing_tokens) THEN region END AS region,
        CASE WHEN crop_type NOT IN (FROM missing_tokens) THEN crop_type END AS crop_type,
        TRY_CAST(regexp_extract(area_hectares, '^[+-]?\d{1,9}$') AS BIGINT) AS area_hectares,
        CASE WHEN owner_name NOT IN (FROM missing_tokens) THEN owner_name END AS owner_name,
        CASE
            WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN TRY_CAST(start_date AS DATE)
        END AS start_date
    FROM farms
)
SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY src_row) = 1
