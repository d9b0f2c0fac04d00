WITH dated AS (SELECT *, min(make_date(year, month, 1)) OVER (PARTITION BY cust_id) AS cohort_month FROM valid_sales),
cells AS (
    SELECT cohort_month,
           CAST((year - year(cohort_month)) * 12 + month - month(cohort_month) AS INTEGER) AS months_since,
           count(DISTINCT cust_id) AS customers, CAST(sum(amount) AS BIGINT) AS sales
    FROM dated GROUP BY ALL
)
SELECT *, customers / arg_min(customers, months_since) OVER (PARTITION BY cohort_month) AS retention FROM cells
