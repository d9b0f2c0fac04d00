WITH months AS (SELECT DISTINCT state, make_date(year, month, 1) AS first_day FROM booked_sales),
calendar AS (
    SELECT state, first_day + CAST(unnest(range(day(last_day(first_day)))) AS INTEGER) AS sale_date FROM months
),
days AS (
    SELECT state, sale_date, CAST(coalesce(sum(amount), 0) AS BIGINT) AS sales
    FROM calendar LEFT JOIN booked_sales USING (state, sale_date) GROUP BY ALL
)
SELECT *,
       CAST(sum(sales) OVER (PARTITION BY state, last_day(sale_date) ORDER BY sale_date) AS BIGINT) AS month_to_date,
       CAST(sum(sales) OVER (PARTITION BY state, year(sale_date) ORDER BY sale_date) AS BIGINT) AS year_to_date,
       sum(sales) OVER (PARTITION BY state ORDER BY sale_date - DATE '1970-01-01' RANGE 6 PRECEDING) / 7 AS mean_7d
FROM days
