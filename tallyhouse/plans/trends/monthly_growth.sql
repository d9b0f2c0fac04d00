WITH months AS (SELECT state, year, month, sales, year * 12 + month AS number FROM report_totals WHERE grain = 'month')
SELECT m.state, m.year, m.month, m.sales, last_month.sales AS prior_month_sales, last_year.sales AS prior_year_sales,
       (m.sales - last_month.sales) / nullif(abs(last_month.sales), 0) AS month_growth,
       (m.sales - last_year.sales) / nullif(abs(last_year.sales), 0) AS year_growth
FROM months m
LEFT JOIN months last_month ON last_month.state = m.state AND last_month.number = m.number - 1
LEFT JOIN months last_year ON last_year.state = m.state AND last_year.number = m.number - 12
