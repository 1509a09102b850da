-- uses: basket_products
select a.product_id, b.product_id as partner_id, count(*) as orders_together
from basket_products a join basket_products b on a.order_id = b.order_id and a.product_id <> b.product_id
group by all
having orders_together >= 2
