-- Whether each MP1 roster rep's stored tier is new since 2021-03 and its reappointment, before 2021-09.
WITH roster AS (
  SELECT r.dataset, ltrim(r.accountnumber, ' ') AS accountnumber, r.loatoassign, r.removalreason, r.reappcamp
    FROM rep_master r
   WHERE EXISTS (SELECT 1 FROM sales_groups g
                  WHERE g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
                    AND g.status = 0 AND g.mailplan = 'MP1')
), base AS (
  SELECT ro.*,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'SEGMENT') AS seg
    FROM roster ro
)
SELECT dataset, accountnumber, seg,
       NOT EXISTS (SELECT 1 FROM kpi_history h
                    WHERE h.dataset = base.dataset AND h.accountnumber = base.accountnumber AND h.kpi_cd = 'SEGMENT'
                      AND h.kpi_value >= base.seg AND h.campaign < '2021-09' AND h.campaign >= '2021-03'
                      AND h.campaign >= base.reappcamp) AS first_time
  FROM base
