-- uses: latest_orders, exact_lines
-- What run 1 writes and what run 2 could write, with how long after run 1's newest purchase each was bought.
select v.order_id, customer_id, order_status,
       make_timestamp(epoch_us(order_purchase_timestamp))::date as order_purchase_date, order_delivered_customer_date,
       (select ifnull(sum(amount), 0)::double from exact_lines where order_id = v.order_id) as total_order_value,
       (select ifnull(sum(payment_value::decimal(20, 2)), 0)::double
           from order_payments_raw where order_id = v.order_id)
           as total_payment_value,
       (select avg(review_score) from order_reviews_raw where order_id = v.order_id) as review_score,
       run::bigint as written_in_run,
       max(epoch_us(order_purchase_timestamp)) filter (run = 1) over () as mark,
       (epoch_us(order_purchase_timestamp) - mark) / 3600e6 as hours_after_mark
from (select 1 as run, * from orders_raw union all by name select 2 as run, * from latest_orders) v
semi join customers_raw using (customer_id)
