-- uses: exact_lines
select make_timestamp(epoch_us(order_purchase_timestamp))::date as order_date, category as product_category,
       count(*) as total_lines, ifnull(sum(price), 0)::double as total_revenue,
       ifnull(sum(freight), 0)::double as total_freight
from exact_lines join orders_raw using (order_id)
where category notnull and order_purchase_timestamp notnull and order_status not in ('canceled', 'unavailable')
group by all
