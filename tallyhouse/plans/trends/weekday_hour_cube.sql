SELECT state, weekday, hour, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales
FROM (SELECT *, CAST(isodow(sale_date) AS INTEGER) AS weekday FROM booked_sales)
GROUP BY CUBE (state, weekday, hour) HAVING count(*) > 0
