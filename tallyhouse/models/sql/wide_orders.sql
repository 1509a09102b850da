-- uses: stg_orders, stg_customers, exact_lines
-- Every order of a known customer, with what most figures need to know about it.
select o.* rename (order_status as status),
       c.customer_unique_id, c.customer_state, c.customer_city, c.customer_zip_code_prefix,
       make_timestamp(epoch_us(o.order_purchase_timestamp))::date as bought_on,
       date_trunc('month', bought_on)::date as bought_month,
       date_trunc('quarter', bought_on)::date as bought_quarter,
       (select ifnull(sum(amount), 0) from exact_lines l where l.order_id = o.order_id) as worth,
       (select count(distinct product_id) from exact_lines l where l.order_id = o.order_id) as products,
       p.paid, p.installments, r.score,
       if(r.n = 0, null, if(r.best >= 4, 'positive', if(r.best = 3, 'neutral', 'negative'))) as mood,
       (o.order_status = 'delivered' and o.delivery_delay_days < 1) is true as punctual,
       (o.order_status = 'delivered' and o.delivery_delay_days >= 1) is true as overdue,
       abs(p.paid - (select ifnull(sum(amount), 0) from exact_lines l where l.order_id = o.order_id)) as pay_gap,
       o.order_status <> 'canceled' as placed,
       placed and o.order_status <> 'unavailable' as fulfillable,
       count(*) over (partition by o.customer_id) as account_orders
from stg_orders o
join stg_customers c on c.customer_id = o.customer_id,
lateral (
    select ifnull(sum(payment_value::decimal(20, 2)), 0) as paid, ifnull(max(payment_installments), 1) as installments
    from order_payments_raw where order_id = o.order_id
) p,
lateral (
    select count(*) as n, avg(review_score) as score, max(review_score) as best
    from order_reviews_raw where order_id = o.order_id
) r
