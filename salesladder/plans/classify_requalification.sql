-- Close label of each MP1 roster rep at the close of 2021-09.
WITH roster AS (
  SELECT r.dataset, ltrim(r.accountnumber, ' ') AS accountnumber, r.loatoassign, r.removalreason, r.reappcamp
    FROM rep_master r
   WHERE EXISTS (SELECT 1 FROM sales_groups g
                  WHERE g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
                    AND g.status = 0 AND g.mailplan = 'MP1')
), base AS (
  SELECT ro.*,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'CURR_CYCL_ID_NR') AS curr
    FROM roster ro
)
SELECT dataset, accountnumber,
       CASE WHEN curr >= 5 THEN 'new'
            WHEN (substr('2021-09', 6, 2) IN ('03', '06', '09', '12') AND loatoassign >= 3) OR loatoassign = 3 THEN 'requalify'
            ELSE 'carry' END AS label
  FROM base
