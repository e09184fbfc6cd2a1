SELECT r.*, f.* EXCLUDE (src_row, farm_id), r.reading_ts::DATE AS date
FROM clean_readings r
LEFT JOIN clean_farms f ON r.farm_id IS NOT DISTINCT FROM f.farm_id
