with versions as (
    select order_id, order_status, null as updated_at, null as update_id from orders_raw
    union all
    select order_id, order_status, updated_at, update_id from order_updates
    qualify row_number() over (partition by order_id, updated_at order by update_id desc) = 1
),
starts as (
    select * from versions
    window life as (partition by order_id order by updated_at nulls first)
    qualify row_number() over life = 1 or order_status is distinct from lag(order_status) over life
)
select order_id, row_number() over periods as period_number, order_status, updated_at as valid_from,
       lead(updated_at) over periods as valid_to, update_id, valid_to isnull as is_current,
       (epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000 as hours_in_status
from starts
window periods as (partition by order_id order by updated_at nulls first)
