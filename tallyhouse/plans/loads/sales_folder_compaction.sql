SELECT file_name, year, month,
       CAST(sum(line_count) OVER (PARTITION BY year, month ORDER BY file_name) - line_count + 1 AS BIGINT) AS first_line,
       line_count, byte_count
FROM (
    SELECT file_name, CAST(year(min(received_at)) AS INTEGER) AS year, CAST(month(min(received_at)) AS INTEGER) AS month,
           count(*) AS line_count, CAST(sum(strlen(coalesce(line, '')) + 1) AS BIGINT) AS byte_count
    FROM sales_text GROUP BY file_name
)
