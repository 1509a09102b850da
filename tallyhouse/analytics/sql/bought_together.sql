-- uses: linked_products
select *, confidence / (select count(*) from basket_products where product_id = partner_id)
              * (select count(distinct order_id) from basket_products) as lift
from (
    select *, row_number() over (partition by product_id order by orders_together desc, partner_id) as rank,
           orders_together / (select count(*) from basket_products where product_id = l.product_id) as confidence
    from linked_products l
)
where rank <= 5
