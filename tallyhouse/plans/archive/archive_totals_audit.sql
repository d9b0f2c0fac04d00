WITH stated AS (SELECT * EXCLUDE (hour, sales), sales AS stated FROM listed_totals WHERE grain <> 'hour'),
children AS (
    SELECT report_id, edition,
           CASE t.grain WHEN 'year' THEN 'state' WHEN 'month' THEN 'year'
                        WHEN 'day' THEN 'month' ELSE 'day' END AS grain,
           state, CASE WHEN t.grain <> 'year' THEN year END AS year,
           CASE WHEN t.grain IN ('day', 'hour') THEN month END AS month,
           CASE WHEN t.grain = 'hour' THEN day END AS day, sales AS child
    FROM listed_totals t WHERE t.grain <> 'state'
),
periods AS (
    SELECT report_id, edition, grain, state, year, month, day, max(stated) AS stated,
           CAST(sum(child) AS BIGINT) AS children_sum
    FROM (FROM stated UNION ALL BY NAME FROM children) GROUP BY ALL
)
SELECT *, CASE WHEN stated IS NULL THEN 'missing_total' WHEN children_sum IS NULL THEN 'no_children'
               WHEN (stated - children_sum) % 4294967296 = 0 THEN 'wrapped' ELSE 'mismatch' END AS finding
FROM periods WHERE stated IS DISTINCT FROM children_sum
