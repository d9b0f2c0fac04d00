SELECT line_id, cust_id, state, sale_date, hour, amount FROM booked_sales
