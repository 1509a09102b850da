-- uses: stg_payments
select *, count(*) as failing_rows
from (
    select 'orders_raw', 'order_status', order_status from orders_raw
    where order_status not in
        ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
    union all
    select 'order_payments_raw', 'payment_type', payment_type from stg_payments
    where payment_type not in ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
) strays(table_name, column_name, bad_value)
group by all
