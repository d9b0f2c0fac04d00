SELECT line_id, cust_id, epoch, amount, origin FROM delivered_sales
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY origin) = 1
