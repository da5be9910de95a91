WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(content, '\r?\n')) AS line,
           generate_subscripts(regexp_split_to_array(content, '\r?\n'), 1)::INTEGER AS line_no
    FROM logger_files
), split AS (
    SELECT *, [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS fields FROM lines
), named AS (
    SELECT *, max(if(line_no = 2, fields, NULL)) OVER (PARTITION BY file_id) AS names FROM split
), stamped AS (
    SELECT *, fields[list_position(names, 'TIMESTAMP')] AS stamp FROM named
)
SELECT file_id, line_no, names, fields, line_no >= 5 AND line <> '' AS is_data,
       if(regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), try_strptime(stamp, '%Y-%m-%d %H:%M:%S'), NULL)
           AS time,
       [
           if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(field AS DOUBLE), NULL)
           FOR field IN fields
       ] AS numbers,
       try_cast(regexp_extract(fields[list_position(names, 'RECORD')], '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT)
           AS record_no
FROM stamped
