SELECT cust_id, state FROM master_states WHERE cust_id IN (SELECT cust_id FROM valid_sales)
