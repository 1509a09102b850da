-- uses: exact_lines
select ifnull(english, category) as category_en, count(distinct order_id) as total_orders, count(*) as total_lines,
       ifnull(sum(price), 0)::double as total_revenue, count(english) > 0 as is_translated
from (
    select *, (select min(product_category_name_english) from product_category_translation_raw
               where product_category_name = stored_category) as english
    from exact_lines join orders_raw using (order_id)
    where category notnull and order_status not in ('canceled', 'unavailable')
)
group by all
