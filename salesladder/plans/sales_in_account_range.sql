-- Award sales of each work-list rep from its appointment campaign to its last closed campaign (raw key).
SELECT k.dataset, k.accountnumber,
       CAST(coalesce((SELECT sum(cs.awardsales) FROM campaign_sales cs
                       WHERE cs.dataset = k.dataset AND cs.accountnumber = k.accountnumber
                         AND cs.campaign BETWEEN (CASE WHEN k.purpose = chr(2) THEN NULL ELSE NULLIF(k.purpose, '') END)
                                             AND NULLIF(k.lastcampend, '')), 0) AS DECIMAL(18,2)) AS sales
  FROM kpi_accounts k
