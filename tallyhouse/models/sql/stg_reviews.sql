select *,
       if(review_score >= 4, 'positive', if(review_score = 3, 'neutral', 'negative')) as review_sentiment,
       length(ifnull(review_comment_message, '')) as comment_length,
       comment_length > 0 as has_comment,
       (review_score between 1 and 5) is false as has_invalid_score
from order_reviews_raw
