SELECT cust_id, year, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales,
       count(DISTINCT sale_date) AS active_days
FROM valid_sales GROUP BY cust_id, year
