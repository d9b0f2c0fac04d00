SELECT line_id, cust_id, epoch, year, month, day, hour, amount FROM valid_sales
