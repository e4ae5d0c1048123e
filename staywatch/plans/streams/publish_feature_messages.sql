SELECT {{attributes}}, {{slot_columns}}, label_index FROM ({{prepared_scoring_rows}})
