SELECT state, count(*) AS customers, count(*) FILTER (bought) AS transacting, count(*) FILTER (NOT bought) AS dormant,
       count(*) FILTER (bought) / count(*) AS activation_rate
FROM (SELECT state, cust_id IN (SELECT cust_id FROM valid_sales) AS bought FROM master_states) GROUP BY state
