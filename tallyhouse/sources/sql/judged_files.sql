-- uses: csv_records
-- Every delivered '.csv' file with its table, its hash and what loading it would give.
select file_id, arrived_at,
       if(base = 'product_category_name_translation.csv', 'product_category_translation', base[:-5]) || '_raw'
           as table_name,
       md5(ifnull(content, '')) as file_hash, sound is true as sound, if(sound, records, 0) as records
from (select *, string_split(source_file, '/')[-1] as base from landing_files where source_file like '%.csv')
left join (
    select file_id, bool_and(whole) and count(distinct len(fields)) = 1 as sound, count(*) - 1 as records
    from csv_records group by all
) using (file_id)
