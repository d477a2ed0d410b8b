-- Subtotal plus all shipping amounts, without tax, per valid order document.
WITH src AS (
  SELECT msg_seq, received_at, market_code, target_order_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.detail') = 'OBJECT' END, false) AS valid
    FROM shop_orders
), docs AS (
  SELECT msg_seq, market_code, target_order_id, CAST(CASE WHEN valid THEN json_extract(payload, '$.detail') END AS JSON) AS d
    FROM src WHERE valid
)
SELECT msg_seq,
       CAST(TRY_CAST(json_extract_string(d, '$.subtotal_price') AS DECIMAL(18,2))
            + coalesce((SELECT sum(TRY_CAST(json_extract_string(s, '$.price_set.presentment_money.amount') AS DECIMAL(18,2)))
                          FROM unnest(json_extract(d, '$.shipping_lines[*]')) AS u(s)), 0) AS DECIMAL(18,2)) AS orderGrandTotal
  FROM docs
