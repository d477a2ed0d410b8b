-- One row per line item of each valid order document.
WITH src AS (
  SELECT msg_seq, received_at, market_code, target_order_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.detail') = 'OBJECT' END, false) AS valid
    FROM shop_orders
), docs AS (
  SELECT msg_seq, market_code, target_order_id, CAST(CASE WHEN valid THEN json_extract(payload, '$.detail') END AS JSON) AS d
    FROM src WHERE valid
), lines AS (
  SELECT msg_seq, unnest(json_extract(d, '$.line_items[*]')) AS x,
         CAST(generate_subscripts(json_extract(d, '$.line_items[*]'), 1) AS INTEGER) AS line_pos
    FROM docs
)
SELECT msg_seq, line_pos,
       json_extract_string(x, '$.id') AS sourceOrderLineId,
       json_extract_string(x, '$.sku') AS itemId,
       TRY_CAST(json_extract_string(x, '$.quantity') AS INTEGER) AS orderedQuantity,
       json_extract_string(x, '$.fulfillment_status') AS orderLineStatus,
       TRY_CAST(json_extract_string(x, '$.price_set.presentment_money.amount') AS DECIMAL(18,2)) AS regularNetPrice
  FROM lines
