WITH arrivals AS (
    SELECT make_timestamp(epoch_us(received_at)) AS received, well_formed,
           epoch_us(received_at) - CASE WHEN well_formed THEN epoch END * 1000000 AS delay
    FROM sales_lines
)
SELECT CAST(received AS DATE) AS received_date, count(*) AS row_count, count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (delay < 0) AS future_dated, count(*) FILTER (delay // 1000000 > 72 * 3600) AS late
FROM arrivals GROUP BY ALL
