SELECT cust_id, epoch, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales,
       CAST(sum(sum(amount)) OVER history AS BIGINT) AS running_sales, epoch - lag(epoch) OVER history AS seconds_since
FROM valid_sales GROUP BY cust_id, epoch WINDOW history AS (PARTITION BY cust_id ORDER BY epoch)
