SELECT
    farm_id, region, crop_type, area_hectares, owner_name, start_date, change_id AS last_change_id
FROM register_events
QUALIFY change_type = 'upsert' AND row_number() OVER (
    PARTITION BY farm_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
