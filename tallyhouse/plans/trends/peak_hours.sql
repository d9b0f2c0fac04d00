SELECT state, year, month,
       CAST(row_number() OVER (PARTITION BY state, year, month ORDER BY sum(amount) DESC, day, hour)
            AS INTEGER) AS place,
       day, hour, CAST(sum(amount) AS BIGINT) AS sales, count(*) AS sale_count
FROM booked_sales GROUP BY state, year, month, day, hour QUALIFY place <= 3
