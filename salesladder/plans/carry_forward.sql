-- Stored tier of each MP1 roster rep and the tier log stored for the campaign before 2021-09.
WITH cal AS (
  SELECT dataset, campnumber, row_number() OVER (PARTITION BY dataset ORDER BY campnumber) AS ord FROM campaign_calendar
), prevs AS (
  SELECT c.dataset, p1.campnumber AS pc1
    FROM cal c LEFT JOIN cal p1 ON p1.dataset = c.dataset AND p1.ord = c.ord - 1
   WHERE c.campnumber = '2021-09'
), roster AS (
  SELECT r.dataset, ltrim(r.accountnumber, ' ') AS accountnumber, r.loatoassign, r.removalreason, r.reappcamp
    FROM rep_master r
   WHERE EXISTS (SELECT 1 FROM sales_groups g
                  WHERE g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
                    AND g.status = 0 AND g.mailplan = 'MP1')
)
SELECT ro.dataset, ro.accountnumber,
       (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'SEGMENT') AS stored_value,
       (SELECT h.kpi_log FROM kpi_history h
         WHERE h.dataset = ro.dataset AND h.accountnumber = ro.accountnumber AND h.kpi_cd = 'SEGMENT' AND h.campaign = pv.pc1) AS prev_log
  FROM roster ro LEFT JOIN prevs pv ON pv.dataset = ro.dataset
