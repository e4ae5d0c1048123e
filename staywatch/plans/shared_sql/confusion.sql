count(*) AS judged,
count(*) FILTER (prediction = 1 AND label_index = 1) AS true_pos,
count(*) FILTER (prediction = 1 AND label_index = 0) AS false_pos,
count(*) FILTER (prediction = 0 AND label_index = 1) AS false_neg,
count(*) FILTER (prediction = 0 AND label_index = 0) AS true_neg,
avg((prediction = label_index)::DOUBLE) AS accuracy,
avg(label_index) FILTER (prediction = 1) AS leave_precision,
avg(prediction) FILTER (label_index = 1) AS leave_recall
