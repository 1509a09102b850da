-- uses: product_sales_rows
select month_date, product_id, seller_state, seller_tier, category as product_category,
       case when grams < 500 then 'light' when grams < 2000 then 'medium' when grams < 10000 then 'heavy'
            else 'very_heavy' end as weight_category,
       count(distinct order_id) as total_orders, count(distinct customer_id) as unique_customers,
       count(distinct seller_id) as unique_sellers, sum(amount)::double as total_revenue,
       avg(amount) as avg_item_value, sum(price)::double as total_price, sum(freight)::double as total_freight,
       sum(order_item_id)::bigint as total_items_sold, avg(score) as avg_review_score,
       total_revenue / unique_customers as revenue_per_customer,
       100 * total_freight / nullif(total_revenue, 0) as freight_pct,
       100 * avg(punctual::int) filter (is_delivered) as on_time_delivery_pct
from product_sales_rows
group by all
