-- MP1 roster reps with both cycle rows stored, with their values.
WITH roster AS (
  SELECT r.dataset, ltrim(r.accountnumber, ' ') AS accountnumber, r.loatoassign, r.removalreason, r.reappcamp
    FROM rep_master r
   WHERE EXISTS (SELECT 1 FROM sales_groups g
                  WHERE g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
                    AND g.status = 0 AND g.mailplan = 'MP1')
)
SELECT ro.dataset, ro.accountnumber,
       (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'CURR_CYCL_ID_NR') AS curr_cycl_id_nr,
       (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'PRV_CYCL_ID_NR') AS prv_cycl_id_nr
  FROM roster ro
 WHERE EXISTS (SELECT 1 FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'CURR_CYCL_ID_NR')
   AND EXISTS (SELECT 1 FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'PRV_CYCL_ID_NR')
