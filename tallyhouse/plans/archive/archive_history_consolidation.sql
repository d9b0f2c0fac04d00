WITH highest AS (SELECT report_id, max(edition) AS edition FROM report_archive_text GROUP BY report_id),
parts AS (
    SELECT state, year, month, day, hour, sales AS printed, 0 AS amount
    FROM listed_totals JOIN highest USING (report_id, edition) WHERE grain = 'hour'
    UNION ALL
    SELECT state, year, month, day, hour, 0, amount FROM booked_sales
)
SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       state, year, month, day, hour, CAST(sum(printed) AS BIGINT) AS archived_sales,
       CAST(sum(amount) AS BIGINT) AS current_sales, CAST(sum(printed + amount) AS BIGINT) AS sales
FROM parts GROUP BY state, ROLLUP (year, month, day, hour)
