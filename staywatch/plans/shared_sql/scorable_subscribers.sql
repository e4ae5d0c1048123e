SELECT DISTINCT *, {{label_index}}
FROM subscribers
WHERE {{features_are_finite}}
