-- uses: wide_orders, dim_product
-- The orders of the daily sales mart, each repeated once per line.
select o.*, bought_on as order_date, product_category_name_en as product_category, sales_tier as product_tier
from wide_orders o
left join order_items_raw using (order_id)
left join dim_product using (product_id)
where placed and bought_on between '2016-09-04' and '2018-10-16'
