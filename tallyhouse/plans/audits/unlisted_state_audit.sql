SELECT state, count(DISTINCT cust_id) AS customers, count(amount) AS sale_count,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS sales
FROM master_states LEFT JOIN valid_sales USING (cust_id)
WHERE state NOT IN (SELECT state_code FROM state_zones) GROUP BY state
