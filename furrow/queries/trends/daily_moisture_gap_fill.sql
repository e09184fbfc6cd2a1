WITH observed AS (
    SELECT
        farm_id, date, mean,
        lead(date) OVER by_date - date AS span,
        lead(mean) OVER by_date - mean AS rise
    FROM finite_days
    WHERE sensor_type = 'SoilMoisture'
    WINDOW by_date AS (PARTITION BY farm_id ORDER BY date)
), holes AS (
    SELECT *, unnest(range(1, span))::INT AS step FROM observed WHERE span BETWEEN 2 AND 4
)
SELECT farm_id, date, mean AS moisture, false AS filled FROM observed
UNION ALL
SELECT farm_id, date + step, mean + rise * step / span, true FROM holes
