-- uses: mart_product_performance
with keyed as (
    select *, row_number() over (order by month_date, product_id, seller_state nulls first, seller_tier nulls first)
        as tie
    from mart_product_performance
)
select month_date, product_id, seller_state, seller_tier, product_category,
       row_number() over (shelf order by total_revenue desc, tie) as category_revenue_rank,
       row_number() over (shelf order by total_orders desc, tie) as category_orders_rank,
       row_number() over (shelf order by round(avg_review_score, 9) desc, total_orders desc, tie)
           as category_rating_rank,
       row_number() over (market order by total_revenue desc, tie) as overall_revenue_rank,
       100 * (total_revenue / nullif(lag(total_revenue) over history, 0) - 1) as mom_revenue_growth_pct,
       100 * (total_orders / lag(total_orders) over history - 1) as mom_orders_growth_pct
from keyed
window shelf as (partition by month_date, product_category),
       market as (partition by month_date),
       history as (partition by product_id order by tie)
