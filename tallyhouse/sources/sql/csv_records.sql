-- uses: csv_fields
select file_id, whole, record_number, list(field order by position) as fields from csv_fields group by all
