WITH days AS (SELECT state, year, sale_date, CAST(sum(amount) AS BIGINT) AS sales FROM booked_sales GROUP BY ALL),
centred AS (SELECT *, median(CAST(sales AS DOUBLE)) OVER (PARTITION BY state, year) AS median_sales FROM days)
SELECT state, sale_date, sales, median_sales,
       median(abs(sales - median_sales)) OVER (PARTITION BY state, year) AS spread
FROM centred QUALIFY spread > 0 AND abs(sales - median_sales) > 5 * spread
