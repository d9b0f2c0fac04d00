WITH duplicates AS (
    SELECT cust_id, count(*) AS line_count, count(DISTINCT state) AS state_count,
           string_agg(DISTINCT state, '#' ORDER BY state) AS states, max(state) AS chosen_state
    FROM valid_customers GROUP BY cust_id HAVING count(*) > 1
)
SELECT duplicates.*, count(amount) AS sale_count, CAST(coalesce(sum(amount), 0) AS BIGINT) AS sales
FROM duplicates LEFT JOIN valid_sales USING (cust_id) GROUP BY ALL
