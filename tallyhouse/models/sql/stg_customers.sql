select * replace (
           lower(regexp_replace(customer_city, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) as customer_city,
           upper(regexp_replace(customer_state, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) as customer_state
       ),
       (customer_city || customer_state) isnull as has_missing_location
from customers_raw
