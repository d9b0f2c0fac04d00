SELECT DISTINCT line_id, cust_id, epoch, amount, state FROM valid_sales LEFT JOIN master_states USING (cust_id)
