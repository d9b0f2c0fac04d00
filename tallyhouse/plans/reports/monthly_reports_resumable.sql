SELECT year, month, count(DISTINCT state) AS states,
       1 + count(DISTINCT state) + count(DISTINCT (state, day)) + count(DISTINCT (state, day, hour)) AS line_count,
       count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales
FROM booked_sales GROUP BY year, month
