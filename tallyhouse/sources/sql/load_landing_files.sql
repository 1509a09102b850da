-- uses: judged_files
select file_id, table_name, file_hash, status, if(status = 'SUCCESS', records, 0) as rows_loaded,
       status = 'SUCCESS'
           and row_number() over (partition by table_name, status order by arrived_at desc, file_id desc) = 1
               as is_current
from (
    select *,
           case when exists (select 1 from load_metadata m
                             where m.status = 'SUCCESS' and m.table_name = f.table_name and m.file_hash = f.file_hash)
                    then 'SKIPPED'
                when not sound then 'FAILED'
                when row_number() over (partition by table_name, file_hash order by arrived_at, file_id) > 1
                    then 'SKIPPED'
                else 'SUCCESS' end as status
    from judged_files f
)
