WITH traded AS (SELECT DISTINCT state, epoch - (epoch % 3600 + 3600) % 3600 AS hour_epoch FROM booked_sales)
SELECT *, (end_epoch - start_epoch) // 3600 AS hours
FROM (SELECT state, hour_epoch + 3600 AS start_epoch,
             lead(hour_epoch) OVER (PARTITION BY state ORDER BY hour_epoch) AS end_epoch
      FROM traded)
WHERE hours >= 6
