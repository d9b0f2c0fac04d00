SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       state, year, month, day, hour,
       CAST(sum(amount) FILTER (origin = 'base') AS BIGINT) AS old_sales, CAST(sum(amount) AS BIGINT) AS sales,
       CASE WHEN min(origin) = 'delta' THEN 'inserted'
            WHEN max(origin) = 'delta' THEN 'updated' ELSE 'kept' END AS action
FROM delivered_sales JOIN master_states USING (cust_id) GROUP BY state, ROLLUP (year, month, day, hour)
