SELECT state, {{confusion}}
FROM ({{stored}})
WHERE prediction IN (0, 1) AND label_index IN (0, 1)
GROUP BY state
