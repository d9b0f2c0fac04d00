WITH dated AS (
    SELECT state, amount, CAST(isoyear(sale_date) AS INTEGER) AS week_year, CAST(week(sale_date) AS INTEGER) AS week,
           CAST(isodow(sale_date) AS INTEGER) AS weekday
    FROM booked_sales
)
SELECT ['weekday', 'week', 'week_year', 'state'][bit_count(grouping(week_year, week, weekday)) + 1] AS grain,
       state, week_year, week, weekday, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales
FROM dated GROUP BY state, ROLLUP (week_year, week, weekday)
