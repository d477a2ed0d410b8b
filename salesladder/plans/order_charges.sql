-- One row per shipping line of each valid order document.
WITH src AS (
  SELECT msg_seq, received_at, market_code, target_order_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.detail') = 'OBJECT' END, false) AS valid
    FROM shop_orders
), docs AS (
  SELECT msg_seq, market_code, target_order_id, CAST(CASE WHEN valid THEN json_extract(payload, '$.detail') END AS JSON) AS d
    FROM src WHERE valid
), charges AS (
  SELECT msg_seq, unnest(json_extract(d, '$.shipping_lines[*]')) AS s,
         CAST(generate_subscripts(json_extract(d, '$.shipping_lines[*]'), 1) AS INTEGER) AS charge_pos
    FROM docs
)
SELECT msg_seq, charge_pos,
       json_extract_string(s, '$.title') AS chargeType,
       TRY_CAST(json_extract_string(s, '$.price_set.presentment_money.amount') AS DECIMAL(18,2)) AS chargeNetValue
  FROM charges
