SELECT column_name AS feature, CAST(row_number() OVER () - 1 AS INTEGER) AS slot
FROM (DESCRIBE SELECT {{features}} FROM subscribers)
