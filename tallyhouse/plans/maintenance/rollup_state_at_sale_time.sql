WITH changes AS (
    SELECT cust_id, make_timestamp(epoch_us(changed_at)) AS holds_from, arg_max(state, line_id) AS state
    FROM dated_updates GROUP BY ALL
),
placed AS (
    SELECT coalesce(c.state, m.state) AS state, year, month, day, hour, amount
    FROM valid_sales s
    ASOF LEFT JOIN changes c ON c.cust_id = s.cust_id AND c.holds_from <= s.sold_at
    LEFT JOIN master_states m ON m.cust_id = s.cust_id
)
SELECT ['hour', 'day', 'month', 'year', 'state'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       state, year, month, day, hour, CAST(sum(amount) AS BIGINT) AS sales
FROM placed WHERE state IS NOT NULL GROUP BY state, ROLLUP (year, month, day, hour)
