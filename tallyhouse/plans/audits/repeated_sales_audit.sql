SELECT cust_id, epoch, amount, count(*) AS row_count, count(DISTINCT line_id) AS line_count,
       amount * (count(*) - 1) AS excess_sales
FROM valid_sales GROUP BY cust_id, epoch, amount HAVING count(*) > 1
