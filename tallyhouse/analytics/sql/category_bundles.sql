-- uses: basket_products
with recursive shelves as (
    select distinct order_id, stored_category from basket_products where stored_category notnull
),
subsets(order_id, members) as (
    select order_id, [stored_category] from shelves
    union all
    select order_id, list_append(members, stored_category)
    from subsets join shelves using (order_id)
    where stored_category > members[-1] and len(members) < 4
)
select array_to_string(members, ' + ') as bundle, len(members) as bundle_size, n as orders, n / baskets as support
from (select members, count(*) as n, (select count(distinct order_id) from shelves) as baskets from subsets group by 1)
where len(members) > 1 and n >= 3 and 2000 * n >= baskets
