SELECT state, hour_epoch, count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS sales
FROM (SELECT *, epoch - (epoch % 3600 + 3600) % 3600 AS hour_epoch FROM booked_sales)
WHERE make_timestamp(epoch_us(received_at)) >= sold_at
  AND make_timestamp(epoch_us(received_at)) < date_trunc('hour', sold_at) + INTERVAL 73 HOUR
GROUP BY ALL
