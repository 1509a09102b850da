-- uses: mart_product_performance
select product_category, product_id, total_revenue,
       row_number() over (
           partition by product_category
           order by total_revenue desc, product_id, seller_state nulls first, seller_tier nulls first
       ) as category_revenue_rank
from mart_product_performance
where month_date = '2018-08-01'
qualify category_revenue_rank <= 10
