SELECT {{features}},
       count(*) FILTER (churn = 'True') AS left_rows,
       count(*) FILTER (churn = 'False') AS stayed_rows,
       least(left_rows, stayed_rows) AS certain_errors
FROM ({{usable_subscribers}})
GROUP BY {{features}}
HAVING count(DISTINCT churn) = 2
