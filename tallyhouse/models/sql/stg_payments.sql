select * replace (lower(regexp_replace(payment_type, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) as payment_type),
       (payment_value < 0) is true as has_negative_value,
       (payment_installments < 1) is true as has_invalid_installments
from order_payments_raw
