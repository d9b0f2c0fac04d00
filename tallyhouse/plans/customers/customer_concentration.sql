WITH spent AS (SELECT cust_id, CAST(sum(amount) AS BIGINT) AS sales FROM valid_sales GROUP BY ALL HAVING sales > 0)
SELECT cust_id, sales, row_number() OVER ranking AS place, CAST(sum(sales) OVER ranking AS BIGINT) AS cumulative_sales,
       sum(sales) OVER ranking / sum(sales) OVER () AS cumulative_share
FROM spent WINDOW ranking AS (ORDER BY sales DESC, cust_id)
