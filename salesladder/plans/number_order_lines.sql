-- Sequential ids of charge lines and of the tax lines of order lines and charges, from 1 within each array.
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
), charges AS (
  SELECT msg_seq, unnest(json_extract(d, '$.shipping_lines[*]')) AS s,
         CAST(generate_subscripts(json_extract(d, '$.shipping_lines[*]'), 1) AS INTEGER) AS charge_pos
    FROM docs
), line_taxes AS (
  SELECT msg_seq, line_pos, CAST(generate_subscripts(json_extract(x, '$.tax_lines[*]'), 1) AS INTEGER) AS pos FROM lines
), charge_taxes AS (
  SELECT msg_seq, charge_pos, CAST(generate_subscripts(json_extract(s, '$.tax_lines[*]'), 1) AS INTEGER) AS pos FROM charges
)
SELECT msg_seq, 'charge' AS kind, CAST(NULL AS INTEGER) AS parent_pos, charge_pos AS pos, charge_pos AS line_id FROM charges
UNION ALL
SELECT msg_seq, 'line_tax', line_pos, pos, pos FROM line_taxes
UNION ALL
SELECT msg_seq, 'charge_tax', charge_pos, pos, pos FROM charge_taxes
