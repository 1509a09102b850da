-- Every field of every delivered '.csv' file, found as a field followed by its delimiter. A file is whole if
-- these tokens add up to all its text.
with tokens as (
    select file_id, array_to_string(parts, '') = body as whole, unnest(parts) as token,
           unnest(range(len(parts))) as position
    from (
        select file_id, regexp_replace(ifnull(content, ''), '^\x{FEFF}', '') || chr(13) || chr(10) as body,
               regexp_extract_all(body, '("([^"]|"")*"|[^",\n]*?)(,|\r?\n)') as parts
        from landing_files
        where source_file like '%.csv'
    )
),
fields as (
    select *, regexp_replace(token, '(,|\r?\n)\z', '') as written,
           ifnull(lag(token[-1] <> ',') over (partition by file_id order by position), true) as opens
    from tokens
    qualify not (opens and token in (chr(10), chr(13) || chr(10)))
)
select file_id, whole, position,
       count(*) filter (opens) over (partition by file_id order by position) - 1 as record_number,
       nullif(if(written[1] = '"', replace(written[2:-2], '""', '"'), written), '') as field
from fields
