WITH malformed AS (
    SELECT 'sales' AS source, line_id, line,
           CASE WHEN regexp_full_match(split_part(line, '#', 1), '[+-]?[0-9]+')
                     AND epoch BETWEEN -62135596800 AND 253402300799 THEN 'bad_amount' ELSE 'bad_epoch' END AS fault
    FROM sales_lines WHERE NOT well_formed
    UNION ALL
    SELECT 'customer', line_id, line, 'short_address' FROM customer_text ANTI JOIN valid_customers USING (line_id)
)
SELECT source, line_id, line,
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN len(string_split(line, '#')) < 3 THEN 'too_few_fields' ELSE fault END AS reason,
       count(*) AS copies
FROM malformed GROUP BY ALL
