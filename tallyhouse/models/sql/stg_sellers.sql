select * replace (
           lower(regexp_replace(seller_city, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) as seller_city,
           upper(regexp_replace(seller_state, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) as seller_state
       ),
       (seller_city || seller_state) isnull as has_missing_location
from sellers_raw
