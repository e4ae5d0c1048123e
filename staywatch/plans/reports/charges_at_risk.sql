WITH bills AS (
    SELECT *, total_day_charge + total_eve_charge + total_night_charge + total_intl_charge AS bill
    FROM ({{latest_stored}})
    WHERE isfinite(COLUMNS('_charge$')) AND {{is_probability}}
)
SELECT state, count(*) AS customers, sum(bill) AS billed, sum(bill * prediction) AS leaver_billed,
       sum(bill * p_leave) AS expected_loss
FROM bills
GROUP BY state
