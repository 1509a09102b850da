-- uses: mart_sales_monthly
select month_date, customer_state, product_category, product_tier, total_orders, total_revenue, avg_review_score
from mart_sales_monthly
where year(month_date) >= 2017
