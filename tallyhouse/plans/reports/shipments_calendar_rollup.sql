WITH dated AS (
    SELECT n_name, CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice ELSE 0 END AS price,
           CAST(year(l_shipdate) AS INTEGER) AS year, CAST(month(l_shipdate) AS INTEGER) AS month,
           CAST(day(l_shipdate) AS INTEGER) AS day, CAST(hour(l_shipdate) AS INTEGER) AS hour
    FROM lineitem LEFT JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN nation ON s_nationkey = n_nationkey
    WHERE l_shipdate IS NOT NULL
)
SELECT ['hour', 'day', 'month', 'year', 'nation'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       n_name AS nation, year, month, day, hour, count(*) AS item_count, sum(price) AS sales
FROM dated GROUP BY n_name, ROLLUP (year, month, day, hour)
