-- uses: latest_orders, exact_lines
select order_id, customer_id, order_status,
       make_timestamp(epoch_us(order_purchase_timestamp))::date as order_purchase_date,
       (order_status = 'delivered' and order_delivered_customer_date < order_estimated_delivery_date + to_hours(24))
           is true as is_on_time_delivery,
       last_update_id,
       (select ifnull(sum(amount), 0)::double from exact_lines where order_id = o.order_id) as total_order_value
from latest_orders o
semi join customers_raw using (customer_id)
