WITH ids AS (
    SELECT cust_id, state, sale_count, sales,
           ltrim(translate(trim(cust_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '0') AS stem
    FROM master_states
    FULL JOIN (SELECT cust_id, count(*) AS sale_count, sum(amount) AS sales FROM valid_sales GROUP BY ALL)
    USING (cust_id)
)
SELECT orphan.cust_id, orphan.sale_count, CAST(orphan.sales AS BIGINT) AS sales, count(*) AS candidates,
       CASE WHEN count(*) = 1 THEN any_value(known.cust_id) END AS suggested_id,
       CASE WHEN count(*) = 1 THEN any_value(known.state) END AS state
FROM ids orphan JOIN ids known USING (stem)
WHERE orphan.state IS NULL AND known.state IS NOT NULL AND stem <> '' GROUP BY 1, 2, 3
