SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date, count(*) AS row_count,
       count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (well_formed AND state IS NULL) AS orphaned,
       count(*) FILTER (well_formed AND state IS NOT NULL) AS reported,
       CAST(coalesce(sum(amount) FILTER (well_formed AND state IS NULL), 0) AS BIGINT) AS orphaned_sales,
       CAST(coalesce(sum(amount) FILTER (well_formed AND state IS NOT NULL), 0) AS BIGINT) AS reported_sales
FROM sales_lines LEFT JOIN master_states USING (cust_id) GROUP BY ALL
