-- uses: judged_files
select table_name, file_hash, count(*) as deliveries, if(sound, 'SUCCESS', 'FAILED') as status, records as rows_loaded
from judged_files
anti join (select * from load_metadata where status = 'SUCCESS') using (table_name, file_hash)
group by all
