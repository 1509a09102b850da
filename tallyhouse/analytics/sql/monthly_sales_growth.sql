-- uses: mart_sales_monthly
select *, 100 * (revenue / nullif(first(revenue) over (order by month_date), 0) - 1) as growth_since_first_pct,
       month_date >= '2017-10-17' as in_last_12_months
from (
    select month_date, round(sum(total_revenue), 2) as revenue, sum(total_orders)::bigint as orders,
           avg(avg_order_value) as aov
    from mart_sales_monthly
    group by all
)
