-- Market code and target order id of each valid delivery.
WITH src AS (
  SELECT msg_seq, received_at, market_code, target_order_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.detail') = 'OBJECT' END, false) AS valid
    FROM shop_orders
), docs AS (
  SELECT msg_seq, market_code, target_order_id, CAST(CASE WHEN valid THEN json_extract(payload, '$.detail') END AS JSON) AS d
    FROM src WHERE valid
)
SELECT msg_seq, market_code AS marketCode, target_order_id AS targetOrderId FROM docs
