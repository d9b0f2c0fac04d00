WITH dated AS (
    SELECT n_name, CASE WHEN isfinite(o_totalprice) THEN o_totalprice ELSE 0 END AS price,
           CAST(year(o_orderdate) AS INTEGER) AS year, CAST(month(o_orderdate) AS INTEGER) AS month,
           CAST(day(o_orderdate) AS INTEGER) AS day, CAST(hour(o_orderdate) AS INTEGER) AS hour
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL
)
SELECT ['hour', 'day', 'month', 'year', 'nation'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       n_name AS nation, year, month, day, hour, count(*) AS order_count, sum(price) AS sales
FROM dated GROUP BY n_name, ROLLUP (year, month, day, hour)
