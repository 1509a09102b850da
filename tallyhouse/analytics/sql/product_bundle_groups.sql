-- uses: linked_products
with recursive reached(product_id, origin) as (
    select product_id, product_id from linked_products group by all having product_id < min(partner_id)
    union
    select partner_id, origin from reached join linked_products using (product_id) where origin < partner_id
)
select product_id, min(origin) as group_id, count(*) over (partition by min(origin)) as group_size,
       (select count(*) from linked_products where product_id = reached.product_id) as links
from reached
group by product_id
