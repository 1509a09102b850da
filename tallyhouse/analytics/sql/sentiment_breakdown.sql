-- uses: wide_orders
select mood as review_sentiment, list_position(['positive', 'neutral', 'negative'], mood)::bigint as sort_order,
       count(*) as orders, 100 * count(*) / sum(count(*)) over () as percentage, avg(score) as avg_score
from wide_orders
where mood notnull
group by mood
