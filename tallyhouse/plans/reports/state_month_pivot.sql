SELECT state, year,
       CAST(sum(amount) FILTER (month = 1) AS BIGINT) AS m01,
       CAST(sum(amount) FILTER (month = 2) AS BIGINT) AS m02,
       CAST(sum(amount) FILTER (month = 3) AS BIGINT) AS m03,
       CAST(sum(amount) FILTER (month = 4) AS BIGINT) AS m04,
       CAST(sum(amount) FILTER (month = 5) AS BIGINT) AS m05,
       CAST(sum(amount) FILTER (month = 6) AS BIGINT) AS m06,
       CAST(sum(amount) FILTER (month = 7) AS BIGINT) AS m07,
       CAST(sum(amount) FILTER (month = 8) AS BIGINT) AS m08,
       CAST(sum(amount) FILTER (month = 9) AS BIGINT) AS m09,
       CAST(sum(amount) FILTER (month = 10) AS BIGINT) AS m10,
       CAST(sum(amount) FILTER (month = 11) AS BIGINT) AS m11,
       CAST(sum(amount) FILTER (month = 12) AS BIGINT) AS m12,
       CAST(sum(amount) AS BIGINT) AS sales
FROM booked_sales GROUP BY state, year
