WITH postings AS (
    SELECT state, year, month, day, hour, amount AS old_amount, NULL AS new_amount FROM booked_sales
    UNION ALL
    SELECT coalesce(u.state, m.state), year, month, day, hour, NULL, amount
    FROM valid_sales LEFT JOIN master_states m USING (cust_id) LEFT JOIN last_updates u USING (cust_id)
)
SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       state, year, month, day, hour,
       CAST(sum(old_amount) AS BIGINT) AS old_sales, CAST(sum(new_amount) AS BIGINT) AS new_sales
FROM postings WHERE state IS NOT NULL
GROUP BY state, ROLLUP (year, month, day, hour) HAVING old_sales IS DISTINCT FROM new_sales
