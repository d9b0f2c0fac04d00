SELECT state, year, month, CAST(sum(amount) AS BIGINT) AS sales FROM booked_sales GROUP BY ALL
