select unnest([1, 2, 3, 4])::bigint as step, unnest(['empty', 'append', 'empty', 'truncate']) as mode,
       unnest([true, true, n = 0, true]) as accepted, unnest([1, 2, 2, 1]) * n as row_count,
       (unnest([1, 2, 2, 1]) * v)::double as payment_total
from (select count(*) as n, ifnull(sum(payment_value::decimal(20, 2)), 0) as v from order_payments_raw)
