-- uses: wide_orders
select order_id, worth::double as total_order_value, paid::double as total_payment_value, pay_gap::double as difference,
       if(count(*) over () > 50, 'error', if(count(*) over () > 10, 'warn', 'pass')) as check_status
from wide_orders
where fulfillable and pay_gap >= 10
