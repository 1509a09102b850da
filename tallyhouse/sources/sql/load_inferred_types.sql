-- uses: csv_records, judged_files
with headers as (
    select file_id, table_name, fields as header from judged_files join csv_records using (file_id)
    where sound and record_number = 0
),
usual as (
    select table_name, header from headers group by table_name, header
    qualify row_number() over (partition by table_name order by count(*) desc, min(file_id)) = 1
),
cells as (
    select table_name, record_number > 0 as is_data, generate_subscripts(fields, 1) as ordinal,
           ifnull(unnest(header), '') as column_name, unnest(fields) as written
    from usual join headers using (table_name, header) join csv_records using (file_id)
),
typed as (
    select table_name, ordinal, column_name,
           case when bool_and(regexp_full_match(v, '-?(0|[1-9]\d{0,17})')) then 'bigint'
                when bool_and(regexp_full_match(v, '-?(0|[1-9]\d{0,17})(\.\d+)?')) then 'double'
                when bool_and(lower(v) in ('true', 'false')) then 'boolean'
                when bool_and(v = ifnull(try_cast(v as date)::varchar, '')) then 'date'
                when bool_and(v = ifnull(try_strptime(v, '%Y-%m-%d %H:%M:%S')::varchar, '')) then 'timestamp'
                else 'string' end as data_type,
           count(*) filter (is_data) as row_count, row_count - count(v) as null_count,
           sum(try_cast(v as double)) as total
    from (select *, if(is_data, written, null) as v from cells)
    group by table_name, ordinal, column_name
)
select * exclude (total), if(data_type in ('bigint', 'double'), total, null) as value_sum from typed
