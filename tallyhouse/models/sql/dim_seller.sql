-- uses: stg_sellers, exact_lines
select s.*, md5(s.seller_id) as seller_key, selling.*,
       case when total_items_sold >= 100 then 'high_volume' when total_items_sold >= 50 then 'medium_volume'
            when total_items_sold >= 10 then 'low_volume' when total_items_sold >= 1 then 'occasional'
            else 'no_sales' end as seller_tier
from stg_sellers s,
lateral (
    select count(distinct order_id), count(*), ifnull(sum(price), 0)::double, avg(price),
           ifnull(sum(freight), 0)::double, count(distinct product_id)
    from exact_lines where seller_id = s.seller_id
) selling(total_orders, total_items_sold, total_revenue, avg_item_price, total_freight, unique_products_sold)
