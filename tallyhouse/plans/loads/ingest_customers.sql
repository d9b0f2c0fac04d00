SELECT line_id, cust_id, name, address,
       CASE WHEN len(string_split(line, '#')) > 3 THEN array_to_string(string_split(line, '#')[4:], '#') END AS rest,
       state
FROM valid_customers
