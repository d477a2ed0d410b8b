-- Validity and typed header fields of each delivered order document.
WITH src AS (
  SELECT msg_seq, received_at, market_code, target_order_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.detail') = 'OBJECT' END, false) AS valid
    FROM shop_orders
), docs AS (
  SELECT msg_seq, market_code, target_order_id, CAST(CASE WHEN valid THEN json_extract(payload, '$.detail') END AS JSON) AS d
    FROM src WHERE valid
)
SELECT s.msg_seq, s.valid,
       json_extract_string(d.d, '$.id') AS order_id,
       json_extract_string(d.d, '$.name') AS order_name,
       json_extract_string(d.d, '$.currency') AS currency,
       json_extract_string(d.d, '$.created_at') AS created_at,
       json_extract_string(d.d, '$.financial_status') AS financial_status,
       json_extract_string(d.d, '$.gateway') AS gateway,
       TRY_CAST(json_extract_string(d.d, '$.subtotal_price') AS DECIMAL(18,2)) AS subtotal_price,
       TRY_CAST(json_extract_string(d.d, '$.total_tax') AS DECIMAL(18,2)) AS total_tax,
       json_extract_string(d.d, '$.customer.id') AS customer_id,
       CASE WHEN s.valid THEN CAST(coalesce(json_array_length(d.d, '$.line_items'), 0) AS INTEGER) END AS line_count,
       CASE WHEN s.valid THEN CAST(coalesce(json_array_length(d.d, '$.shipping_lines'), 0) AS INTEGER) END AS shipping_count,
       CASE WHEN s.valid THEN CAST(coalesce(json_array_length(d.d, '$.discount_codes'), 0) AS INTEGER) END AS discount_code_count
  FROM src s LEFT JOIN docs d ON d.msg_seq = s.msg_seq
