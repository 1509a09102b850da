-- uses: dim_seller
select row_number() over (order by total_revenue desc, seller_id) as rank, seller_id, seller_city, seller_state,
       total_orders, total_revenue, unique_products_sold, seller_tier
from dim_seller
where seller_tier <> 'no_sales'
qualify rank <= 20
