WITH keys AS (
  SELECT DISTINCT dataset, accountnumber, campaign FROM kpi_history WHERE kpi_cd IN ('QLFD_SLS_AMT', 'SEGMENT')
), stored AS (
  SELECT k.*, q.kpi_value AS qualified_sales, q.kpi_log AS sales_log, s.kpi_value AS tier, s.kpi_log AS tier_log
  FROM keys k
  LEFT JOIN kpi_history q ON q.kpi_cd = 'QLFD_SLS_AMT' AND q.dataset = k.dataset AND q.accountnumber = k.accountnumber AND q.campaign = k.campaign
  LEFT JOIN kpi_history s ON s.kpi_cd = 'SEGMENT' AND s.dataset = k.dataset AND s.accountnumber = k.accountnumber AND s.campaign = k.campaign
), logged AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(substr(sales_log, 6), ' ', 1), '-?([0-9]{1,16}([.][0-9]{1,2})?|[.][0-9]{1,2})') AND starts_with(sales_log, 'AWS: ')
      THEN CAST(split_part(substr(sales_log, 6), ' ', 1) AS DECIMAL(18,2)) END AS sales_logged,
    CASE WHEN regexp_full_match(split_part(substr(tier_log, 6), ' ', 1), '-?([0-9]{1,16}([.][0-9]{1,2})?|[.][0-9]{1,2})') AND starts_with(tier_log, 'AWS: ')
      THEN CAST(split_part(substr(tier_log, 6), ' ', 1) AS DECIMAL(18,2)) END AS tier_logged
  FROM stored
)
SELECT dataset, accountnumber, campaign, qualified_sales, sales_log, sales_logged, sales_logged = qualified_sales AS sales_agrees,
  tier, tier_log, tier_logged, tier_logged = qualified_sales AS tier_agrees
FROM logged
