-- uses: wide_orders
select (sign(score) * floor(abs(score) + 0.5))::bigint as review_score, count(*) as orders
from wide_orders
where score notnull
group by all
