WITH lines AS (FROM training_csv)
{{csv_rows}}
