-- uses: mart_product_performance
select *, 100 * sum(revenue) filter (rank <= 3) over () / nullif(round(sum(revenue) over (), 2), 0) as top3_share_pct
from (
    select product_category, sum(total_orders)::bigint as orders, round(sum(total_revenue), 2) as revenue,
           avg(avg_review_score) as avg_rating,
           row_number() over (order by round(sum(total_revenue), 2) desc, product_category) as rank
    from mart_product_performance
    group by product_category
)
where rank <= 15
