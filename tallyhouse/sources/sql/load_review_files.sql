-- uses: csv_records
with parsed as (
    select file_id, record_number, fields[1] as review_id, fields[2] as order_id,
           try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+\z') as bigint) as review_score,
           fields[4] as review_comment_title, fields[5] as review_comment_message,
           if(length(fields[6]) = 19, try_strptime(fields[6] || '+00', '%Y-%m-%d %H:%M:%S%z'), null)
               as review_creation_date,
           if(length(fields[7]) = 19, try_strptime(fields[7] || '+00', '%Y-%m-%d %H:%M:%S%z'), null)
               as review_answer_timestamp,
           whole and len(fields) = 7 and (
               record_number = 0
               or [fields[3] isnull, fields[6] isnull, fields[7] isnull]
                  = [review_score isnull, review_creation_date isnull, review_answer_timestamp isnull]
           ) as sound
    from csv_records join landing_files using (file_id)
    where ends_with(source_file, '/order_reviews.csv')
)
select * exclude (sound)
from parsed
qualify bool_and(sound) over (partition by file_id) and record_number > 0
