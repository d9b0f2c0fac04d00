WITH by_state AS (
    SELECT year, sales_region, state, CAST(sum(amount) AS BIGINT) AS sales
    FROM booked_sales LEFT JOIN state_zones ON state_code = state GROUP BY ALL
),
by_region AS (SELECT year, sales_region, CAST(sum(sales) AS BIGINT) AS sales FROM by_state GROUP BY ALL)
SELECT year, 'state' AS level, sales_region, state, sales,
       sales / nullif(sum(sales) OVER (PARTITION BY year, sales_region), 0) AS share,
       CAST(rank() OVER (PARTITION BY year, sales_region ORDER BY sales DESC) AS INTEGER) AS sales_rank
FROM by_state
UNION ALL
SELECT year, 'region', sales_region, NULL, sales, sales / nullif(sum(sales) OVER (PARTITION BY year), 0),
       CAST(rank() OVER (PARTITION BY year ORDER BY sales DESC) AS INTEGER)
FROM by_region
UNION ALL
SELECT year, 'all', NULL, NULL, CAST(sum(sales) AS BIGINT), NULL, NULL FROM by_region GROUP BY year
