-- uses: exact_lines
select order_id,
       if(l.n isnull, 'no_lines', if(p.n isnull, 'no_payments', if(p.v < l.v, 'underpaid', 'overpaid'))) as problem,
       ifnull(l.n, 0) as line_count, ifnull(p.n, 0) as payment_count,
       ifnull(l.v, 0)::double as total_order_value, ifnull(p.v, 0)::double as total_payment_value
from (select order_id, count(*) as n, ifnull(sum(amount), 0) as v from exact_lines group by all) l
full join (
    select order_id, count(*) as n, ifnull(sum(payment_value::decimal(20, 2)), 0) as v
        from order_payments_raw group by all
) p using (order_id)
where (abs(p.v - l.v) < 0.02) is not true
