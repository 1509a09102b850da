-- uses: raw_table_profile
select table_name, column_name, row_count as checked_rows, null_count as failures,
       if(null_count = 0, 'pass', 'fail') as status
from raw_table_profile
where column_name like '%\_id' escape '\'
   or column_name in ('order_status', 'order_purchase_timestamp', 'customer_state', 'seller_state', 'price',
                      'freight_value', 'payment_sequential', 'payment_type', 'payment_value', 'review_score')
