-- uses: wide_orders
select *, 100 * (1 - issue_count / nullif(total_orders, 0)) as score_pct
from (
    select unnest(['Quality Issues', 'Payment Mismatches', 'Missing Reviews', 'Not Delivered']) as issue_type,
           unnest([count(*) filter (has_data_quality_issue), count(*) filter (pay_gap >= 0.02),
                   count(*) - count(score), count(*) - count(order_delivered_customer_date)]) as issue_count,
           count(*) as total_orders, avg(delivery_days) as avg_delivery_days
    from wide_orders
)
