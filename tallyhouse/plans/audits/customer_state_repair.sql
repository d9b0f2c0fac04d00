WITH lines AS (
    SELECT *, list_filter(string_split(line, '#')[4:], lambda part: regexp_full_match(part, '[0-9]{5}'))[1] AS postcode,
           state IN (SELECT state_code FROM state_zones) AS listed
    FROM valid_customers
),
majorities AS (
    SELECT postcode, state AS by_postcode FROM lines WHERE listed GROUP BY postcode, state
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY postcode)
),
chosen AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY state DESC, line_id) = 1),
words AS (
    SELECT cust_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT cust_id, string_split(translate(address, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                                       ' ') AS parts FROM chosen)
),
named AS (
    SELECT cust_id, arg_max(word, place) AS by_address FROM words JOIN state_zones ON word = state_code GROUP BY cust_id
)
SELECT cust_id, chosen.state AS old_state, coalesce(by_address, by_postcode) AS state,
       CASE WHEN by_address IS NOT NULL THEN 'address' WHEN by_postcode IS NOT NULL THEN 'postcode' ELSE 'none' END
           AS evidence,
       count(amount) AS sale_count, CAST(coalesce(sum(amount), 0) AS BIGINT) AS sales
FROM chosen LEFT JOIN named USING (cust_id) LEFT JOIN majorities USING (postcode) LEFT JOIN valid_sales USING (cust_id)
WHERE NOT listed GROUP BY 1, 2, 3, 4
