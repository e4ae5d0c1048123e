SELECT DISTINCT *, {{label_index}}
FROM subscribers
WHERE COLUMNS(*) IS NOT NULL AND {{features_are_finite}} AND churn IN ('True', 'False')
