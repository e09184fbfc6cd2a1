WITH states AS (
    SELECT *, CASE change_type
        WHEN 'upsert' THEN (region, crop_type, area_hectares, owner_name, start_date)
    END AS state
    FROM register_events
    QUALIFY row_number() OVER (PARTITION BY farm_id, changed_at ORDER BY change_id DESC) = 1
), real_changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY farm_id ORDER BY changed_at NULLS FIRST
    )
)
SELECT
    farm_id,
    count(state) OVER in_time::INT AS version_no,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to,
    region, crop_type, area_hectares, owner_name, start_date
FROM real_changes
WINDOW in_time AS (PARTITION BY farm_id ORDER BY changed_at NULLS FIRST)
QUALIFY change_type = 'upsert'
