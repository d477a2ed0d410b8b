-- One row per tax line inside each order line of each valid order document.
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
), taxes AS (
  SELECT msg_seq, line_pos, unnest(json_extract(x, '$.tax_lines[*]')) AS t,
         CAST(generate_subscripts(json_extract(x, '$.tax_lines[*]'), 1) AS INTEGER) AS tax_pos
    FROM lines
)
SELECT msg_seq, line_pos, tax_pos,
       json_extract_string(t, '$.title') AS taxType,
       TRY_CAST(json_extract_string(t, '$.price') AS DECIMAL(18,2)) AS taxValue,
       TRY_CAST(json_extract_string(t, '$.rate') AS DECIMAL(9,6)) AS taxRate
  FROM taxes
