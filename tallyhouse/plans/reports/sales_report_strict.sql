WITH checks (check_name, checked, passed) AS (
    VALUES ('customer_line', (SELECT count(*) FROM customer_text), (SELECT count(*) FROM valid_customers)),
           ('sales_line', (SELECT count(*) FROM sales_text), (SELECT count(*) FROM valid_sales)),
           ('known_customer', (SELECT count(*) FROM valid_sales), (SELECT count(*) FROM booked_sales))
)
SELECT check_name, checked, checked - passed AS failed, bool_and(checked = passed) OVER () AS published FROM checks
