SELECT
    row_number() OVER (ORDER BY readings DESC, farm_id)::INT AS position,
    farm_id, readings,
    readings / sum(readings) OVER () AS share
FROM readings_per_farm
QUALIFY position <= 10
