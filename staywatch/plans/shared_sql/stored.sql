SELECT doc_id, stored_at, customer_id, state, international_plan, voice_mail_plan, prediction,
       probability[1] AS p_stay, probability[2] AS p_leave,
       CAST(make_timestamp(epoch_us(stored_at)) AS DATE) AS stored_day,
       {{numbers_from_text}}
FROM prediction_docs
