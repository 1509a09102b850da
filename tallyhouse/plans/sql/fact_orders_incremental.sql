-- uses: offered_fact_rows
select * exclude (mark, hours_after_mark)
from offered_fact_rows
where written_in_run = 1 or mark isnull or hours_after_mark > 0
qualify written_in_run = max(written_in_run) over (partition by order_id)
