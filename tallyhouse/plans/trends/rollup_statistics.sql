SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       state, year, month, day, hour, count(*) AS sale_count, count(DISTINCT cust_id) AS customers,
       CAST(sum(greatest(amount, 0)) AS BIGINT) AS gross, CAST(sum(least(amount, 0)) AS BIGINT) AS refunds,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount
FROM booked_sales GROUP BY state, ROLLUP (year, month, day, hour)
