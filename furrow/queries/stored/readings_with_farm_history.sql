SELECT r.*, version_no, region, crop_type, area_hectares
FROM clean_readings r
LEFT JOIN farm_register_history h
    ON h.farm_id = r.farm_id
    AND reading_ts >= coalesce(valid_from, '-infinity')
    AND reading_ts < coalesce(valid_to, 'infinity')
