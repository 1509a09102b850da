-- uses: wide_orders
select strftime(bought_on, '%Y-%m') as month, count(*) as orders, sum(worth)::double as revenue
from wide_orders
where status = 'delivered'
group by all
