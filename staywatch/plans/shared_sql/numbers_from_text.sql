CASE WHEN regexp_full_match({{whole_columns}}, ' *[+-]?[0-9]+ *')
     THEN try_cast(trim({{whole_columns}}) AS BIGINT) END AS '\1',
CASE WHEN regexp_full_match({{real_columns}}, ' *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity) *')
     THEN try_cast(trim({{real_columns}}) AS DOUBLE) END AS '\1'
