-- Stored qualified-sales history of campaign 2021-10 for each MP1 roster rep.
WITH roster AS (
  SELECT r.dataset, ltrim(r.accountnumber, ' ') AS accountnumber, r.loatoassign, r.removalreason, r.reappcamp
    FROM rep_master r
   WHERE EXISTS (SELECT 1 FROM sales_groups g
                  WHERE g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
                    AND g.status = 0 AND g.mailplan = 'MP1')
)
SELECT ro.dataset, ro.accountnumber,
       (SELECT h.kpi_value FROM kpi_history h WHERE h.dataset = ro.dataset AND h.accountnumber = ro.accountnumber
           AND h.kpi_cd = 'QLFD_SLS_AMT' AND h.campaign = '2021-10') AS hist_value,
       (SELECT h.kpi_log FROM kpi_history h WHERE h.dataset = ro.dataset AND h.accountnumber = ro.accountnumber
           AND h.kpi_cd = 'QLFD_SLS_AMT' AND h.campaign = '2021-10') AS hist_log
  FROM roster ro
