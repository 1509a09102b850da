-- uses: wide_orders, exact_lines, dim_seller
-- The lines of the product mart.
select l.*, o.* exclude (order_id), bought_month as month_date, seller_state, seller_tier
from exact_lines l
join wide_orders o using (order_id)
left join dim_seller using (seller_id)
where placed and bought_on notnull and category notnull
