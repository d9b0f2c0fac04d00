WITH cycles AS (
    SELECT year(received_at) AS cycle_year FROM delivered_lines
    UNION SELECT year(received_at) FROM customer_update_text
),
first_received AS (
    SELECT * FROM delivered_sales QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at, origin) = 1
),
updated AS (
    SELECT cycle_year, cust_id, state FROM cycles JOIN dated_updates ON year(received_at) <= cycle_year
    QUALIFY row_number() OVER (PARTITION BY cycle_year, cust_id ORDER BY changed_at DESC, line_id DESC) = 1
)
SELECT CAST(cycle_year AS INTEGER) AS cycle_year, coalesce(updated.state, master_states.state) AS state, year, month,
       count(*) AS sale_count, count(DISTINCT cust_id) AS buyers, CAST(sum(amount) AS BIGINT) AS sales
FROM cycles JOIN first_received ON year(received_at) <= cycle_year
LEFT JOIN updated USING (cycle_year, cust_id) LEFT JOIN master_states USING (cust_id)
GROUP BY 1, 2, 3, 4
