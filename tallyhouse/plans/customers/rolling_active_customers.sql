WITH visits AS (SELECT DISTINCT state, cust_id, sale_date FROM booked_sales),
reach AS (SELECT *, CAST(unnest(range(30)) AS INTEGER) AS age FROM visits)
SELECT state, reach.sale_date + age AS sale_date, count(DISTINCT cust_id) FILTER (age < 1) AS active_1d,
       count(DISTINCT cust_id) FILTER (age < 7) AS active_7d, count(DISTINCT cust_id) AS active_30d
FROM reach GROUP BY 1, 2 HAVING active_1d > 0
