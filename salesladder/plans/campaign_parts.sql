-- Campaign number, quarter, position in the quarter and quarter-end flag of each open campaign.
WITH p AS (
  SELECT dataset, accountnumber, currcamp,
         CASE WHEN regexp_matches(substr(currcamp, 6, 2), '^[0-9]{2}$') THEN CAST(substr(currcamp, 6, 2) AS INTEGER) END AS campaign_nr
    FROM kpi_accounts
)
SELECT dataset, accountnumber, currcamp, campaign_nr,
       CAST(ceil(campaign_nr / 3) AS INTEGER) AS quarter,
       CAST((((campaign_nr - 1) % 3) + 3) % 3 AS INTEGER) AS quarter_pos,
       campaign_nr IN (3, 6, 9, 12) AS quarter_end
  FROM p
