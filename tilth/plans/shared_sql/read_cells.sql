-- The cells of archive and drafts, with every reading of their text.
SELECT *, try_cast(regexp_extract(text, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS as_integer,
       try_cast(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS as_number,
       try_cast(regexp_extract(text, '^ *(\d{4}-\d\d-\d\d)( |$)', 1) AS DATE) AS as_date,
       epoch(try_cast(regexp_extract(text, '^ *(([01]?\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIME))::INTEGER AS as_clock,
       as_date + coalesce(
           try_cast(regexp_extract(text, '^ *[\d-]{10} +(([01]?\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIME), TIME '00:00:00'
       ) AS as_date_time,
       coalesce(isinf(as_number), false) OR text IN (
           '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) AS blank
FROM (
    FROM workbook_cells
    UNION ALL
    FROM draft_cells ANTI JOIN workbook_cells USING (workbook_id)
)
