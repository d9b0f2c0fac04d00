WITH spent AS (SELECT state, cust_id, year, sum(amount) AS total FROM booked_sales GROUP BY ALL),
compared AS (
    SELECT state, year, earlier, total
    FROM spent
    FULL JOIN (SELECT state, cust_id, year + 1 AS year, total AS earlier FROM spent) USING (state, cust_id, year)
)
SELECT state, year,
       CAST(coalesce(sum(earlier), 0) AS BIGINT) AS prior_sales,
       CAST(coalesce(sum(total) FILTER (earlier IS NULL), 0) AS BIGINT) AS gained,
       CAST(coalesce(sum(-earlier) FILTER (total IS NULL), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(total - earlier) FILTER (total > earlier), 0) AS BIGINT) AS grown,
       CAST(coalesce(sum(total - earlier) FILTER (total < earlier), 0) AS BIGINT) AS shrunk,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS sales
FROM compared GROUP BY state, year
