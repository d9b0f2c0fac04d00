WITH copies AS (SELECT * FROM booked_sales QUALIFY row_number() OVER (PARTITION BY line_id) > 1)
SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       state, year, month, day, hour, count(*) AS extra_rows, CAST(sum(amount) AS BIGINT) AS excess_sales
FROM copies GROUP BY state, ROLLUP (year, month, day, hour)
