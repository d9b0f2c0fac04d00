SELECT kind, name, entries, CAST(sales AS BIGINT) AS sales FROM (
    SELECT 'table' AS kind, grain AS name, count(*) AS entries, sum(sales) AS sales FROM report_totals GROUP BY grain
    UNION ALL
    SELECT 'state_report', state, count(*), sum(sales) FILTER (grain = 'hour') FROM report_totals GROUP BY state
    UNION ALL
    SELECT 'month_report', year || '-' || month, count(*), sum(sales) FILTER (grain = 'hour')
    FROM report_totals WHERE month IS NOT NULL GROUP BY year, month
    UNION ALL
    SELECT 'dropped', 'customer_line', count(*) - (SELECT count(*) FROM valid_customers), NULL FROM customer_text
    UNION ALL
    SELECT 'dropped', 'sales_line', count(*), NULL FROM sales_lines WHERE NOT well_formed
    UNION ALL
    SELECT 'dropped', 'unknown_customer', count(*), coalesce(sum(amount), 0)
    FROM valid_sales ANTI JOIN master_states USING (cust_id)
)
