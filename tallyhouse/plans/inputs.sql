-- The parsed inputs, in DuckDB's dialect. Every job's statement is evaluated after this WITH clause.
WITH delivered_lines AS (
    SELECT *,
           TRY_CAST(split_part(line, '#', 1) AS BIGINT) AS epoch,
           split_part(line, '#', 2) AS cust_id,
           TRY_CAST(split_part(line, '#', 3) AS INTEGER) AS amount,
           coalesce(regexp_full_match(line, '[+-]?[0-9]+#[^#]*#[+-]?[0-9]+')
                    AND epoch BETWEEN -62135596800 AND 253402300799 AND amount IS NOT NULL, false) AS well_formed
    FROM (SELECT *, 'base' AS origin FROM sales_text UNION ALL SELECT *, 'delta' FROM sales_delta_text)
),
sales_lines AS (SELECT * FROM delivered_lines WHERE origin = 'base'),
delivered_sales AS (
    SELECT origin, line_id, file_name, received_at, epoch, cust_id, amount,
           make_timestamp(CASE WHEN well_formed THEN epoch END * 1000000) AS sold_at,
           CAST(sold_at AS DATE) AS sale_date,
           CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month,
           CAST(day(sold_at) AS INTEGER) AS day, CAST(hour(sold_at) AS INTEGER) AS hour
    FROM delivered_lines WHERE well_formed
),
valid_sales AS (SELECT * FROM delivered_sales WHERE origin = 'base'),
valid_customers AS (
    SELECT line_id, line, split_part(line, '#', 1) AS cust_id, split_part(line, '#', 2) AS name,
           split_part(line, '#', 3) AS address, right(address, 2) AS state
    FROM customer_text WHERE length(split_part(line, '#', 3)) >= 2
),
master_states AS (SELECT cust_id, max(state) AS state FROM valid_customers GROUP BY cust_id),
booked_sales AS (SELECT * FROM valid_sales JOIN master_states USING (cust_id)),
update_lines AS (
    SELECT DISTINCT line_id, changed_at, received_at, split_part(line, '#', 1) AS cust_id,
           right(split_part(line, '#', 3), 2) AS state
    FROM customer_update_text WHERE length(split_part(line, '#', 3)) >= 2
),
dated_updates AS (SELECT * FROM update_lines WHERE changed_at IS NOT NULL),
last_updates AS (
    SELECT * FROM dated_updates
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY changed_at DESC, line_id DESC) = 1
),
report_totals AS (
    SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
           state, year, month, day, hour, CAST(sum(amount) AS BIGINT) AS sales
    FROM booked_sales GROUP BY state, ROLLUP (year, month, day, hour)
),
archived_totals AS (
    SELECT * FROM (
        SELECT report_id, edition, line_no, line,
               CASE WHEN regexp_full_match(line, '[^#]{2}#####[+-]?[0-9]+') THEN 'state'
                    WHEN regexp_full_match(line, '[^#]{2}#[0-9]{1,4}#####[+-]?[0-9]+') THEN 'year'
                    WHEN regexp_full_match(line, '[^#]{2}(#[0-9]{1,4}){2}###[+-]?[0-9]+') THEN 'month'
                    WHEN regexp_full_match(line, '[^#]{2}(#[0-9]{1,4}){3}##[+-]?[0-9]+') THEN 'day'
                    WHEN regexp_full_match(line, '[^#]{2}(#[0-9]{1,4}){4}#[+-]?[0-9]+') THEN 'hour' END AS grain,
               split_part(line, '#', 1) AS state,
               TRY_CAST(split_part(line, '#', 2) AS INTEGER) AS year,
               TRY_CAST(split_part(line, '#', 3) AS INTEGER) AS month,
               TRY_CAST(split_part(line, '#', 4) AS INTEGER) AS day,
               TRY_CAST(split_part(line, '#', 5) AS INTEGER) AS hour,
               TRY_CAST(split_part(line, '#', -1) AS INTEGER) AS sales
        FROM report_archive_text
    ) WHERE grain IS NOT NULL AND sales IS NOT NULL
),
listed_totals AS (
    SELECT report_id, edition, grain, state, year, month, day, hour, CAST(arg_max(sales, line_no) AS BIGINT) AS sales
    FROM archived_totals GROUP BY ALL
)
