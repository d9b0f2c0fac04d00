WITH highest AS (SELECT report_id, max(edition) AS edition FROM report_archive_text GROUP BY report_id),
lines AS (
    SELECT report_id, concat(state, '#', year, '#', month, '#', day, '#', hour, '#', sum(sales)) AS line
    FROM listed_totals JOIN highest USING (report_id, edition) WHERE grain = 'hour'
    GROUP BY report_id, state, ROLLUP (year, month, day, hour)
)
SELECT report_id, CAST(1 AS BIGINT) AS line_no, 'state#year#month#day#hour#sales' AS line FROM highest
UNION ALL
SELECT report_id, 1 + row_number() OVER (PARTITION BY report_id ORDER BY line), line FROM lines
