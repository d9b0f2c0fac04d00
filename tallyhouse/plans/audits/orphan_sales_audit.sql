SELECT cust_id, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales,
       min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       cust_id IN (SELECT split_part(line, '#', 1) FROM customer_text WHERE line <> '') AS has_malformed_line
FROM valid_sales ANTI JOIN master_states USING (cust_id) GROUP BY cust_id
