SELECT state, account_length, area_code, international_plan, voice_mail_plan
FROM ({{stored}})
WHERE prediction = 1
