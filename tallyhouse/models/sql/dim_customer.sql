-- uses: stg_customers, stg_orders
select c.*, md5(c.customer_id) as customer_key, ordering.*, reviewing.*,
       case when total_orders >= 3 then 'loyal' when total_orders = 2 then 'repeat'
            when total_orders = 1 then 'one_time' else 'unknown' end as customer_segment
from stg_customers c,
lateral (
    select count(*), min(order_purchase_timestamp), max(order_purchase_timestamp), avg(delivery_days),
           count(*) filter (order_status = 'delivered'), count(*) filter (order_status = 'canceled')
    from stg_orders where customer_id = c.customer_id
) ordering(total_orders, first_order_date, last_order_date, avg_delivery_days, delivered_orders, canceled_orders),
lateral (
    select avg(review_score), count(distinct review_id)
    from orders_raw join order_reviews_raw using (order_id) where customer_id = c.customer_id
) reviewing(avg_review_score, total_reviews)
