WITH counts AS (SELECT cust_id, count(*) AS updates FROM dated_updates GROUP BY cust_id)
SELECT cust_id, coalesce(u.state, m.state) AS state, changed_at, coalesce(updates, 0) AS update_count
FROM master_states m FULL JOIN last_updates u USING (cust_id) LEFT JOIN counts USING (cust_id)
