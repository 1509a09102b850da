-- uses: wide_orders
select expectation, observed, (round(observed, 12) between low and high) is true as success
from (
    select unnest([
        {expectation: 'row_count', observed: count(*)::double, low: 90000.0, high: 150000},
        ('order_value_mean', avg(worth), 100, 300),
        ('order_id_not_null', ifnull(avg((order_id notnull)::int), 1), 1, 1),
        ('order_id_unique', ifnull(avg((copies = 1)::int), 1), 1, 1),
        ('order_status_in_set', ifnull(avg((status in ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced',
                                                       'processing', 'approved', 'created'))::int), 1), 1, 1),
        ('order_value_between', ifnull(avg((worth between 0 and 100000)::int), 1), 0.99, 1),
        ('delivery_days_between', ifnull(avg((delivery_days between 0 and 365)::int), 1), 0.99, 1),
        ('review_score_between', ifnull(avg((score between 1 and 5)::int), 1), 0.95, 1)
    ], recursive := true)
    from (select *, count(*) over (partition by order_id) as copies from wide_orders)
)
