WITH once AS (SELECT file_name, line_id, well_formed, amount, count(*) AS copies FROM sales_lines GROUP BY ALL)
SELECT file_name, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS line_count,
       count(*) FILTER (NOT well_formed) AS malformed,
       CASE WHEN bool_and(well_formed) THEN 'loaded' ELSE 'rejected' END AS status,
       CAST(CASE WHEN bool_and(well_formed) THEN sum(amount) ELSE 0 END AS BIGINT) AS loaded_sales
FROM once GROUP BY file_name
