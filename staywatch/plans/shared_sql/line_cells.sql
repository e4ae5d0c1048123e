list_transform(
    regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
    lambda cell: regexp_replace(cell, '^"(.*)"$', '\1')
)
