WITH counted AS (
    SELECT cust_id, epoch, amount, epoch - lag(epoch) OVER (PARTITION BY cust_id ORDER BY epoch) AS pause
    FROM valid_sales WHERE make_timestamp(epoch_us(received_at)) BETWEEN sold_at AND sold_at + INTERVAL 72 HOUR
),
numbered AS (
    SELECT *, sum(CASE WHEN pause > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY cust_id ORDER BY epoch) AS visit
    FROM counted
)
SELECT cust_id, min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(*) AS sale_count,
       CAST(sum(amount) AS BIGINT) AS sales
FROM numbered GROUP BY cust_id, visit
