-- uses: mart_sales_daily
select *, 100 * sum(revenue) filter (rank <= 3) over () / nullif(round(sum(revenue) over (), 2), 0) as top3_share_pct
from (
    select customer_state, sum(total_orders)::bigint as orders, round(sum(total_revenue), 2) as revenue,
           count(distinct customer_city) as cities,
           row_number() over (order by round(sum(total_revenue), 2) desc, customer_state nulls last) as rank
    from mart_sales_daily
    group by customer_state
)
where rank <= 10
