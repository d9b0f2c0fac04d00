WITH spent AS (SELECT state, year, cust_id, CAST(sum(amount) AS BIGINT) AS sales FROM booked_sales GROUP BY ALL)
SELECT state, year, CAST(row_number() OVER (PARTITION BY state, year ORDER BY sales DESC, cust_id) AS INTEGER) AS place,
       cust_id, sales, sales / nullif(sum(sales) OVER (PARTITION BY state, year), 0) AS share
FROM spent QUALIFY place <= 10
