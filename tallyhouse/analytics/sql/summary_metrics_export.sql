-- uses: kpi_overview, product_sales_rows, daily_sales_rows
select unnest(['Total Revenue', 'Total Orders', 'Avg Order Value', 'Total Customers', 'Avg Review Score']) as metric,
       unnest([ifnull(total_revenue, 0), total_orders, avg_order_value, total_customers, avg_review_score]) as number,
       null as label
from kpi_overview
union all
select 'Top Product Category', null,
       (select category from product_sales_rows group by 1 order by sum(amount) desc, 1 limit 1)
union all
select 'Top State', null,
       (select customer_state from daily_sales_rows where customer_state notnull
        group by 1 order by sum(worth) desc, 1 limit 1)
