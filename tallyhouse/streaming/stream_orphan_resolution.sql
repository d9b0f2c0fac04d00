WITH first_updates AS (
    SELECT * FROM update_lines QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY received_at, line_id) = 1
),
held AS (SELECT DISTINCT line_id, cust_id, amount, received_at FROM valid_sales ANTI JOIN master_states USING (cust_id))
SELECT s.line_id, s.cust_id, amount, state, CASE WHEN state IS NULL THEN 'expired' ELSE 'resolved' END AS status
FROM held s LEFT JOIN first_updates u
  ON u.cust_id = s.cust_id AND epoch_us(u.received_at) - epoch_us(s.received_at) <= 604800000000
