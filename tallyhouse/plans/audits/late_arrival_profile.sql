WITH delays AS (
    SELECT year, month, CAST(CAST(make_timestamp(epoch_us(received_at)) AS DATE) - sale_date AS INTEGER) AS days_late,
           count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales
    FROM valid_sales GROUP BY ALL
)
SELECT *, sum(sale_count) OVER (PARTITION BY year, month ORDER BY days_late)
          / sum(sale_count) OVER (PARTITION BY year, month) AS arrived_share
FROM delays
