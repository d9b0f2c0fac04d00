SELECT u.state, year, month, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales
FROM valid_sales ANTI JOIN master_states USING (cust_id) LEFT JOIN last_updates u USING (cust_id) GROUP BY ALL
