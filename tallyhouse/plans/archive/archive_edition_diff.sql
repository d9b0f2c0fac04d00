WITH pairs AS (
    SELECT report_id, edition, lag(edition) OVER (PARTITION BY report_id ORDER BY edition) AS earlier
    FROM (SELECT DISTINCT report_id, edition FROM report_archive_text) QUALIFY earlier IS NOT NULL
),
sides AS (
    SELECT p.report_id, p.edition, grain, state, year, month, day, hour, sales AS old_sales, NULL AS new_sales
    FROM pairs p JOIN listed_totals t ON t.report_id = p.report_id AND t.edition = p.earlier
    UNION ALL
    SELECT report_id, edition, grain, state, year, month, day, hour, NULL, sales
    FROM pairs JOIN listed_totals USING (report_id, edition)
),
periods AS (
    SELECT * EXCLUDE (old_sales, new_sales), max(old_sales) AS old_sales, max(new_sales) AS new_sales
    FROM sides GROUP BY ALL
)
SELECT *, CASE WHEN old_sales IS NULL THEN 'added' WHEN new_sales IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM periods WHERE old_sales IS DISTINCT FROM new_sales
