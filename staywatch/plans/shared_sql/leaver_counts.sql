count(*) AS total, count(*) FILTER (prediction = 1) AS leavers
