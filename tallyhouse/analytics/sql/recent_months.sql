-- uses: monthly_sales_growth
select month_date, revenue, orders from monthly_sales_growth where in_last_12_months
