-- Qualified sales at the close of campaign 2021-09 for mail plan MP1.
WITH cal AS (
  SELECT dataset, campnumber, row_number() OVER (PARTITION BY dataset ORDER BY campnumber) AS ord FROM campaign_calendar
), prevs AS (
  SELECT c.dataset, p1.campnumber AS pc1, p2.campnumber AS pc2
    FROM cal c
    LEFT JOIN cal p1 ON p1.dataset = c.dataset AND p1.ord = c.ord - 1
    LEFT JOIN cal p2 ON p2.dataset = c.dataset AND p2.ord = c.ord - 2
   WHERE c.campnumber = '2021-09'
), roster AS (
  SELECT r.dataset, ltrim(r.accountnumber, ' ') AS accountnumber, r.loatoassign, r.removalreason, r.reappcamp
    FROM rep_master r
   WHERE EXISTS (SELECT 1 FROM sales_groups g
                  WHERE g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
                    AND g.status = 0 AND g.mailplan = 'MP1')
), base AS (
  SELECT ro.*, pv.pc1, pv.pc2,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'CURR_CYCL_ID_NR') AS curr,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'QLFD_SLS_AMT') AS old,
         (SELECT sum(cs.awardsales) FROM campaign_sales cs
           WHERE cs.dataset = ro.dataset AND ltrim(cs.accountnumber, ' ') = ro.accountnumber
             AND cs.campaign BETWEEN pv.pc2 AND '2021-09') AS s,
         (SELECT count(*) FROM campaign_sales cs
           WHERE cs.dataset = ro.dataset AND ltrim(cs.accountnumber, ' ') = ro.accountnumber
             AND cs.campaign BETWEEN pv.pc2 AND '2021-09') AS n_sales,
         (SELECT h.kpi_log FROM kpi_history h
           WHERE h.dataset = ro.dataset AND h.accountnumber = ro.accountnumber AND h.kpi_cd = 'QLFD_SLS_AMT' AND h.campaign = pv.pc1) AS prev_log,
         ((substr('2021-09', 6, 2) IN ('03', '06', '09', '12') AND ro.loatoassign >= 3) OR ro.loatoassign = 3) AS req
    FROM roster ro
    LEFT JOIN prevs pv ON pv.dataset = ro.dataset
   WHERE EXISTS (SELECT 1 FROM kpi_snapshot s WHERE s.dataset = ro.dataset AND s.accountnumber = ro.accountnumber AND s.kpi_cd = 'CURR_CYCL_ID_NR')
), val AS (
  SELECT *,
         CAST(CASE WHEN curr >= 5 THEN 0 WHEN req THEN coalesce(s, 0) ELSE coalesce(old, 0) END AS DECIMAL(18,2)) AS v,
         CAST(CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS VARCHAR) AS s_txt
    FROM base
)
SELECT dataset, accountnumber, '2021-09' AS campaign, v AS kpi_value,
       CASE WHEN curr >= 5 THEN NULL
            WHEN req THEN 'AWS: ' || regexp_replace(
                 CASE WHEN contains(s_txt, '.') THEN regexp_replace(regexp_replace(s_txt, '0+$', ''), '\.$', '') ELSE s_txt END,
                 '^(-?)0\.', '\1.')
            ELSE prev_log END AS kpi_log
  FROM val
 WHERE coalesce(old, -1) <> v OR n_sales > 0 OR removalreason = 0
