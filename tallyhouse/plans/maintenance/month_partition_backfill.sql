SELECT state, sale_date, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales,
       bool_or(bool_or(origin = 'delta')) OVER (PARTITION BY year, month) AS rebuilt
FROM delivered_sales JOIN master_states USING (cust_id) GROUP BY state, sale_date, year, month
