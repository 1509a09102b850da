-- uses: exact_lines
select distinct order_id, product_id, stored_category
from exact_lines join orders_raw using (order_id)
where category notnull and order_status not in ('canceled', 'unavailable')
