-- Day after the end of the campaign that closes the qualification period, from the stored cycle.
WITH cal AS (
  SELECT dataset, campnumber, enddate,
         row_number() OVER (PARTITION BY dataset ORDER BY campnumber) AS ord
    FROM campaign_calendar
), acc AS (
  SELECT k.*,
         NULLIF(k.currcamp, '') AS cc,
         CASE WHEN regexp_matches(substr(k.currcamp, 6, 2), '^[0-9]{2}$')
               AND CAST(substr(k.currcamp, 6, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN (CAST(substr(k.currcamp, 6, 2) AS INTEGER) - 1) % 3 END AS q,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s
           WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ')
             AND s.kpi_cd = 'CURR_CYCL_ID_NR') AS curr
    FROM kpi_accounts k
), tgt AS (
  SELECT acc.*,
         CASE WHEN loatoassign = 0 THEN 2 WHEN loatoassign = 1 THEN 1 WHEN loatoassign = 2 THEN 0
              WHEN curr >= 5 THEN 2 WHEN q = 0 THEN 2 WHEN q = 1 THEN 1 ELSE 0 END AS ahead
    FROM acc
)
SELECT t.dataset,
       ltrim(t.accountnumber, ' ') AS accountnumber,
       CAST(NULL AS DECIMAL(18,2)) AS kpi_val_nr,
       (SELECT strftime(c2.enddate + 1, '%Y%m%d')
          FROM cal c1 JOIN cal c2 ON c2.dataset = c1.dataset AND c2.ord = c1.ord + t.ahead
         WHERE c1.dataset = t.dataset AND c1.campnumber = t.cc) AS kpi_val_txt,
       t.currcamp AS campaign
  FROM tgt t
