-- uses: wide_orders
select *, date '2018-11-17' - make_timestamp(epoch_us(last_updated))::date as days_since_last_update,
       (days_since_last_update > 30) is true as is_stale
from (
    select 'fact_orders', max(order_purchase_timestamp) from wide_orders
    union all select 'dim_customer', max(timestamptz '2018-10-18 02:00:00+00') from customers_raw
    union all select 'mart_executive_summary', max(timestamptz '2018-10-18 02:00:00+00') from wide_orders
              where fulfillable and bought_on notnull
    union all select 'mart_churn_prediction', max(timestamptz '2018-10-18 02:00:00+00') from wide_orders
              where bought_on notnull
) newest(table_name, last_updated)
