WITH local_sales AS (
    SELECT state, amount, timezone('America/Los_Angeles', timezone('UTC', sold_at)) AS clock FROM booked_sales
),
dated AS (
    SELECT state, amount, CAST(year(clock) AS INTEGER) AS year, CAST(month(clock) AS INTEGER) AS month,
           CAST(day(clock) AS INTEGER) AS day, CAST(hour(clock) AS INTEGER) AS hour
    FROM local_sales
)
SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       state, year, month, day, hour, CAST(sum(amount) AS BIGINT) AS sales
FROM dated GROUP BY state, ROLLUP (year, month, day, hour)
