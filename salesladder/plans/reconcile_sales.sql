WITH posted AS (
  SELECT dataset, ltrim(accountnumber, ' ') AS account, CASE WHEN campaign NOT IN ('', chr(2)) THEN campaign END AS campaign,
    sum(coalesce(awardsales, 0)) AS amount
  FROM campaign_sales GROUP BY ALL
), invoiced AS (
  SELECT dataset, ltrim(invoiceaccount, ' ') AS account, CASE WHEN purpose NOT IN ('', chr(2)) THEN purpose END AS campaign,
    sum(coalesce(awardsales, 0)) AS amount, count(*) - count(DISTINCT j) AS repeated
  FROM invoice_journal j GROUP BY ALL
)
SELECT coalesce(p.dataset, i.dataset) AS dataset, coalesce(p.account, i.account) AS account, coalesce(p.campaign, i.campaign) AS campaign,
  CAST(p.amount AS DECIMAL(28,2)) AS posted_sales, CAST(i.amount AS DECIMAL(28,2)) AS invoiced_sales,
  CAST(coalesce(p.amount, 0) - coalesce(i.amount, 0) AS DECIMAL(28,2)) AS difference,
  CASE WHEN i.dataset IS NULL THEN 'posted only' WHEN p.dataset IS NULL THEN 'invoiced only'
    WHEN p.amount = i.amount THEN 'equal' ELSE 'different' END AS status,
  coalesce(i.repeated, 0) AS repeated_lines
FROM posted p FULL JOIN invoiced i
  ON p.dataset = i.dataset AND p.account = i.account AND coalesce(p.campaign, '-') = coalesce(i.campaign, '-')
