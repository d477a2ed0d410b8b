-- Tagged channel data: the order priority first, then one entry per discount code.
WITH src AS (
  SELECT msg_seq, received_at, market_code, target_order_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.detail') = 'OBJECT' END, false) AS valid
    FROM shop_orders
), docs AS (
  SELECT msg_seq, market_code, target_order_id, CAST(CASE WHEN valid THEN json_extract(payload, '$.detail') END AS JSON) AS d
    FROM src WHERE valid
), p AS (
  SELECT msg_seq, d,
         CASE WHEN coalesce((SELECT bool_or(contains(lower(json_extract_string(s, '$.title')), 'next day')
                                       OR contains(lower(json_extract_string(s, '$.title')), 'express'))
                             FROM unnest(json_extract(d, '$.shipping_lines[*]')) AS u(s)), false)
            THEN 'HIGH' ELSE 'NORMAL' END AS priority
    FROM docs
)
SELECT msg_seq,
       list_concat([{'propertyKey': 'orderPriority', 'propertyValue': priority}],
                   coalesce(list_transform(json_extract(d, '$.discount_codes[*]'),
                                           lambda c: {'propertyKey': 'discountCode', 'propertyValue': json_extract_string(c, '$.code')}),
                            [])) AS channelSpecificData
  FROM p
