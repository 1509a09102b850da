select date_trunc('week', make_timestamp(epoch_us(review_answer_timestamp)))::date as week_start, count(*) as reviews,
       count(*) filter (review_score >= 4) as positive_reviews, count(*) filter (review_score = 3) as neutral_reviews,
       reviews - positive_reviews - neutral_reviews as negative_reviews, avg(review_score) as avg_review_score
from (select distinct review_id, order_id, review_score, review_answer_timestamp from order_reviews_raw)
where review_answer_timestamp notnull
group by 1
