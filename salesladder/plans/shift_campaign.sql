-- Each work-list rep's open campaign moved one campaign back along its market's calendar.
WITH cal AS (
  SELECT dataset, campnumber, row_number() OVER (PARTITION BY dataset ORDER BY campnumber) AS ord FROM campaign_calendar
)
SELECT k.dataset, k.accountnumber, k.currcamp,
       (SELECT c2.campnumber FROM cal c1 JOIN cal c2 ON c2.dataset = c1.dataset AND c2.ord = c1.ord - 1
         WHERE c1.dataset = k.dataset AND c1.campnumber = k.currcamp) AS shifted
  FROM kpi_accounts k
