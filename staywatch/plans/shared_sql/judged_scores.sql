FROM ({{stored}})
WHERE label_index IN (0, 1) AND {{is_probability}}
