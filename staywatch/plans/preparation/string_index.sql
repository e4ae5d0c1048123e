WITH counted AS (
    SELECT customer_id, state, international_plan, voice_mail_plan, churn AS label,
           count(*) OVER (PARTITION BY state) AS by_state,
           count(*) OVER (PARTITION BY international_plan) AS by_international,
           count(*) OVER (PARTITION BY voice_mail_plan) AS by_voice_mail,
           count(*) OVER (PARTITION BY churn) AS by_label
    FROM (SELECT DISTINCT * FROM subscribers WHERE {{is_complete}})
)
SELECT customer_id, state, international_plan, voice_mail_plan, label,
       (dense_rank() OVER (ORDER BY by_state DESC, state) - 1)::DOUBLE AS state_index,
       (dense_rank() OVER (ORDER BY by_international DESC, international_plan) - 1)::DOUBLE
           AS international_plan_index,
       (dense_rank() OVER (ORDER BY by_voice_mail DESC, voice_mail_plan) - 1)::DOUBLE AS voice_mail_plan_index,
       (dense_rank() OVER (ORDER BY by_label DESC, label) - 1)::DOUBLE AS label_index
FROM counted
