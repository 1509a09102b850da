-- uses: wide_orders, exact_lines
with taken as (select *, bought_quarter as quarter_start from wide_orders where fulfillable and bought_on notnull)
select *
from (
    select quarter_start, count(distinct customer_state), count(distinct customer_city),
           100 * max(v) / nullif(sum(v), 0)
    from (select quarter_start, customer_state, customer_city, sum(worth) as v from taken group by all)
    group by all
) places(quarter_start, active_states, active_cities, geographic_concentration_pct)
left join (
    select quarter_start, count(*), 100 * max(v) / nullif(sum(v), 0)
    from (select quarter_start, category, sum(worth) as v from taken join exact_lines using (order_id) group by all)
    where category notnull
    group by all
) shelves(quarter_start, active_categories, category_concentration_pct) using (quarter_start)
