SELECT {{attributes}}, label, label_index, p_stay, p_leave, prediction FROM ({{scored_files}})
