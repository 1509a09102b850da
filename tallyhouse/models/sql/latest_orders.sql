-- Every order in its newest version; last_update_id is null if that is still the extract's.
select * exclude (updated_at) rename (update_id as last_update_id)
from (select * from order_updates union all by name select * from orders_raw)
qualify row_number() over (partition by order_id order by updated_at desc nulls last, update_id desc) = 1
