SELECT state, year, month,
       CAST(coalesce(sum(amount) FILTER (in_time), 0) AS BIGINT) AS first_sales,
       CAST(sum(amount) AS BIGINT) AS final_sales,
       count(*) FILTER (NOT in_time) AS late_count,
       (final_sales - first_sales) / nullif(abs(first_sales), 0) AS revision
FROM (SELECT *, make_timestamp(epoch_us(received_at)) < last_day(sale_date) + 4 AS in_time FROM booked_sales)
GROUP BY state, year, month
