WITH dated AS (
    SELECT n_name, CASE WHEN isfinite(value) THEN value ELSE 0 END AS price,
           CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
           CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour
    FROM events LEFT JOIN customer ON user_id = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
    WHERE ts IS NOT NULL
)
SELECT ['hour', 'day', 'month', 'year', 'nation'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       n_name AS nation, year, month, day, hour, count(*) AS event_count, sum(price) AS sales
FROM dated GROUP BY n_name, ROLLUP (year, month, day, hour)
