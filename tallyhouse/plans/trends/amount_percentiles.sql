WITH sorted AS (
    SELECT state, year, count(*) AS n, list(amount ORDER BY amount) AS amounts FROM booked_sales GROUP BY ALL
)
SELECT state, year, n AS sale_count,
       amounts[(n * 25 + 99) // 100] AS p25, amounts[(n * 50 + 99) // 100] AS p50,
       amounts[(n * 75 + 99) // 100] AS p75, amounts[(n * 99 + 99) // 100] AS p99
FROM sorted
