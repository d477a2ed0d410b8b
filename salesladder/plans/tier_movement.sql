-- Per market and campaign: stored tiers that rose, fell, stayed or were stored first, against the latest earlier row.
WITH seg AS (
  SELECT h.dataset, h.accountnumber, h.campaign, h.kpi_value,
         (SELECT max(p.campaign) FROM kpi_history p
           WHERE p.dataset = h.dataset AND p.accountnumber = h.accountnumber AND p.kpi_cd = 'SEGMENT'
             AND p.campaign < h.campaign) AS prev_campaign
    FROM kpi_history h
   WHERE h.kpi_cd = 'SEGMENT'
), moved AS (
  SELECT s.dataset, s.campaign,
         CASE WHEN s.prev_campaign IS NULL THEN 'first'
              WHEN s.kpi_value IS NULL OR p.kpi_value IS NULL THEN 'unknown'
              WHEN s.kpi_value > p.kpi_value THEN 'up'
              WHEN s.kpi_value < p.kpi_value THEN 'down'
              ELSE 'same' END AS move
    FROM seg s
    LEFT JOIN kpi_history p ON p.dataset = s.dataset AND p.accountnumber = s.accountnumber
                           AND p.kpi_cd = 'SEGMENT' AND p.campaign = s.prev_campaign
)
SELECT dataset, campaign,
       count(*) FILTER (WHERE move = 'up') AS up_count,
       count(*) FILTER (WHERE move = 'down') AS down_count,
       count(*) FILTER (WHERE move = 'same') AS same_count,
       count(*) FILTER (WHERE move = 'first') AS first_count,
       count(*) FILTER (WHERE move = 'unknown') AS unknown_count
  FROM moved
 GROUP BY dataset, campaign
