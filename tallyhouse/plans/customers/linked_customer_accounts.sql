WITH RECURSIVE accounts AS (
    SELECT DISTINCT cust_id, translate(trim(name, ' ') || '#' || trim(address, ' '),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS holder
    FROM valid_customers WHERE trim(name, ' ') <> '' AND trim(address, ' ') <> ''
),
spokes AS (SELECT cust_id AS a, min(cust_id) OVER (PARTITION BY holder) AS b FROM accounts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (cust_id, other) AS (
    SELECT cust_id, cust_id FROM master_states
    UNION
    SELECT cust_id, b FROM reached JOIN links ON a = other
),
members AS (SELECT cust_id, min(other) AS group_id FROM reached GROUP BY cust_id),
spent AS (SELECT cust_id, sum(amount) AS sales FROM valid_sales GROUP BY cust_id)
SELECT cust_id, group_id, count(*) OVER buyer AS group_size,
       CAST(coalesce(sum(sales) OVER buyer, 0) AS BIGINT) AS group_sales
FROM members LEFT JOIN spent USING (cust_id) WINDOW buyer AS (PARTITION BY group_id)
