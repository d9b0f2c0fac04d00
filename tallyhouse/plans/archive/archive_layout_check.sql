WITH editions AS (
    SELECT report_id, edition, count(*) AS line_count,
           arg_min(coalesce(line, ''), line_no) = 'state#year#month#day#hour#sales' AS header_first
    FROM report_archive_text GROUP BY ALL
),
totals AS (
    SELECT report_id, edition,
           line <= lag(line) OVER (PARTITION BY report_id, edition ORDER BY line_no) AS is_break, line
    FROM archived_totals
)
SELECT report_id, edition, line_count, header_first,
       line_count - count(line) - CAST(header_first AS INTEGER) AS stray_lines,
       count(*) FILTER (is_break) AS order_breaks, header_first AND stray_lines = 0 AND order_breaks = 0 AS intact
FROM editions LEFT JOIN totals USING (report_id, edition) GROUP BY report_id, edition, line_count, header_first
