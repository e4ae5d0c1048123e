SELECT DISTINCT * RENAME (churn AS label) FROM subscribers WHERE {{is_complete}}
