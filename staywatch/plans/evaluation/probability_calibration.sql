SELECT least(floor(10 * p_leave), 9)::INTEGER AS band, count(*) AS total, avg(p_leave) AS mean_p_leave,
       avg(label_index) AS observed_rate, avg((p_leave - label_index) ** 2) AS brier
FROM ({{judged_scores}})
GROUP BY band
