WITH changes AS (SELECT cust_id, changed_at, arg_max(state, line_id) AS to_state FROM dated_updates GROUP BY ALL),
moves AS (
    SELECT *, coalesce(lag(to_state) OVER (PARTITION BY cust_id ORDER BY changed_at), state) AS from_state
    FROM changes LEFT JOIN master_states USING (cust_id)
)
SELECT CAST(year(make_timestamp(epoch_us(changed_at))) AS INTEGER) AS year, from_state, to_state,
       count(*) AS moves, count(DISTINCT cust_id) AS customers
FROM moves WHERE from_state <> to_state GROUP BY ALL
