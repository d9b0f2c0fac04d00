WITH timelines AS (
    SELECT cust_id, changed_at, arg_max(state, line_id) AS state FROM dated_updates GROUP BY ALL
    UNION ALL
    SELECT cust_id, NULL, state FROM master_states
),
openings AS (
    SELECT * FROM timelines
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cust_id ORDER BY changed_at NULLS FIRST)
)
SELECT cust_id, CAST(row_number() OVER runs AS INTEGER) AS version, state, changed_at AS valid_from,
       lead(changed_at) OVER runs AS valid_to
FROM openings WINDOW runs AS (PARTITION BY cust_id ORDER BY changed_at NULLS FIRST)
