WITH frequencies AS (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL)
SELECT
    table_name, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(max(n) FILTER (cell IS NULL), 0) AS missing_count,
    count(cell) AS distinct_count,
    min(length(cell))::INT AS min_length,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY ALL
