WITH gaps AS (
    SELECT
        farm_id, date, reading_value_mean,
        row_number() OVER by_date AS position,
        (date - lag(date) OVER by_date)::INT AS gap_days
    FROM daily_soil_moisture
    WHERE reading_value_mean < 30
    WINDOW by_date AS (PARTITION BY farm_id ORDER BY date)
)
SELECT *, count(*) FILTER (coalesce(gap_days, 0) <> 1) OVER by_date AS run_id
FROM gaps
WINDOW by_date AS (PARTITION BY farm_id ORDER BY date)
