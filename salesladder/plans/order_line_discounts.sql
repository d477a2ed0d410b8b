-- Line amount after discount and offer unit price (half away from zero, to cents) per order line.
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
), v AS (
  SELECT msg_seq, line_pos,
         TRY_CAST(json_extract_string(x, '$.quantity') AS INTEGER) AS q,
         CAST(TRY_CAST(json_extract_string(x, '$.price_set.presentment_money.amount') AS DECIMAL(18,2))
              * TRY_CAST(json_extract_string(x, '$.quantity') AS INTEGER)
              - coalesce(TRY_CAST(json_extract_string(x, '$.total_discount_set.shop_money.amount') AS DECIMAL(18,2)), 0)
              AS DECIMAL(18,2)) AS amount
    FROM lines
), c AS (
  SELECT *, CAST(amount * 100 AS BIGINT) AS cents FROM v
)
SELECT msg_seq, line_pos, amount AS orderedLineAmount, amount AS deliveredLineAmount,
       CASE WHEN q IS NULL OR q = 0 OR cents IS NULL THEN NULL
            ELSE CAST(CAST(sign(cents) * sign(q) * ((2 * abs(cents) + abs(q)) // (2 * abs(q))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
       END AS offerNetPrice
  FROM c
