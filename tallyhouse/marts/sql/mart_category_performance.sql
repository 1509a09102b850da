-- uses: exact_lines
with sold(category, total_orders, unique_products, unique_customers, unique_sellers, total_revenue, avg_product_price,
          total_freight, avg_freight_per_item) as (
    select category, count(distinct order_id), count(distinct product_id), count(distinct customer_id),
           count(distinct seller_id), sum(price)::double, avg(price), sum(freight)::double, avg(freight)
    from exact_lines join orders_raw using (order_id)
    where category notnull and order_status not in ('canceled', 'unavailable')
    group by category
),
rated(category, avg_review_score, total_reviews, positive_review_pct, negative_review_pct) as (
    select category, avg(review_score), count(distinct review_id),
           100 * count(*) filter (review_score >= 4) / count(*), 100 * count(*) filter (review_score <= 2) / count(*)
    from exact_lines join order_reviews_raw using (order_id)
    group by category
)
select *,
       100 * total_revenue / (select nullif(round(sum(total_revenue), 2), 0) from sold) as revenue_share_pct,
       100 * total_orders / (select sum(total_orders) from sold) as order_share_pct,
       total_orders / nullif(unique_customers, 0) as orders_per_customer,
       total_revenue / nullif(unique_customers, 0) as revenue_per_customer,
       unique_products / nullif(unique_sellers, 0) as products_per_seller
from sold left join rated using (category)
