-- The nine header fields of each valid order document under their target names.
WITH src AS (
  SELECT msg_seq, received_at, market_code, target_order_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.detail') = 'OBJECT' END, false) AS valid
    FROM shop_orders
), docs AS (
  SELECT msg_seq, market_code, target_order_id, CAST(CASE WHEN valid THEN json_extract(payload, '$.detail') END AS JSON) AS d
    FROM src WHERE valid
)
SELECT msg_seq,
       json_extract_string(d, '$.id') AS sourceOrderId,
       json_extract_string(d, '$.name') AS orderNumber,
       json_extract_string(d, '$.currency') AS orderCurrency,
       json_extract_string(d, '$.created_at') AS createdDateTime,
       json_extract_string(d, '$.customer.id') AS customerAccount,
       json_extract_string(d, '$.financial_status') AS paymentStatus,
       json_extract_string(d, '$.gateway') AS paymentMethod,
       TRY_CAST(json_extract_string(d, '$.subtotal_price') AS DECIMAL(18,2)) AS orderSubtotalAmount,
       TRY_CAST(json_extract_string(d, '$.total_tax') AS DECIMAL(18,2)) AS orderTaxAmount
  FROM docs
