SELECT cust_id, m.state AS old_state, coalesce(u.state, m.state) AS state, changed_at,
       CASE WHEN m.state IS NULL THEN 'inserted' WHEN u.state <> m.state THEN 'moved' ELSE 'kept' END AS action
FROM master_states m FULL JOIN last_updates u USING (cust_id)
