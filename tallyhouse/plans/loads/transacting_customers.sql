SELECT DISTINCT cust_id FROM valid_sales
