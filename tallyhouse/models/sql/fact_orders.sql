-- uses: wide_orders, exact_lines, stg_payments, stg_reviews
select o.order_id, md5(o.order_id) as order_key, md5(customer_id) as customer_key, status as order_status,
       bought_on as order_purchase_date, delivery_days, delivery_delay_days, is_delivered,
       products as total_products, goods.*, worth::double as total_order_value,
       installments as max_installments, paid::double as total_payment_value, methods.*,
       score as review_score, mood as review_sentiment,
       (select bool_or(has_comment) from stg_reviews where order_id = o.order_id) as has_review_comment,
       punctual as is_on_time_delivery, overdue as is_late_delivery,
       pay_gap >= 0.02 as has_payment_mismatch, has_data_quality_issue
from wide_orders o,
lateral (
    select count(distinct seller_id), ifnull(sum(price), 0)::double, ifnull(sum(freight), 0)::double
    from exact_lines where order_id = o.order_id
) goods(total_sellers, total_price, total_freight),
lateral (
    select count(payment_type), string_agg(payment_type, ', ' order by payment_type)
    from (select distinct payment_type from stg_payments where order_id = o.order_id)
) methods(payment_methods_count, payment_types)
