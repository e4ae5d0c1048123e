WITH lines AS (FROM scoring_csv)
{{csv_rows}}
