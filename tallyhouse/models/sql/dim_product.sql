-- uses: stg_products, exact_lines
select p.product_id, md5(p.product_id) as product_key, product_category_name_en, product_weight_g, product_volume_cm3,
       selling.*, reviewing.*,
       case when total_items_sold >= 100 then 'best_seller' when total_items_sold >= 50 then 'popular'
            when total_items_sold >= 10 then 'moderate' when total_items_sold >= 1 then 'low_volume'
            else 'no_sales' end as sales_tier
from stg_products p,
lateral (
    select count(distinct order_id), count(*), ifnull(sum(price), 0)::double, avg(price), min(price)::double,
           max(price)::double, ifnull(sum(freight), 0)::double
    from exact_lines where product_id = p.product_id
) selling(total_orders, total_items_sold, total_revenue, avg_price, min_price, max_price, total_freight),
lateral (
    select avg(review_score), count(distinct review_id)
    from exact_lines join order_reviews_raw using (order_id) where product_id = p.product_id
) reviewing(avg_review_score, total_reviews)
