SELECT state, CAST(1 AS BIGINT) AS line_no, 'state#year#month#day#hour#sales' AS line
FROM report_totals WHERE grain = 'state'
UNION ALL
SELECT state,
       1 + row_number() OVER (
           PARTITION BY state ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, hour NULLS FIRST),
       concat(state, '#', year, '#', month, '#', day, '#', hour, '#', sales)
FROM report_totals
