WITH lines AS (
    SELECT concat(state, '#', year, '#', month, '#', day, '#', hour, '#', CASE WHEN grain = 'year' THEN '#' END,
                  ((sales + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648) AS line
    FROM report_totals
)
SELECT CAST(1 AS BIGINT) AS line_no, 'state#year#month#day#hour#sales' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY line), line FROM lines
