-- Clearing of the first-time tier mark for work-list reps in a new-rep cycle that carry one.
SELECT k.dataset,
       ltrim(k.accountnumber, ' ') AS accountnumber,
       k.currcamp AS campaign,
       CAST(NULL AS DECIMAL(18,2)) AS kpi_value,
       CAST(NULL AS VARCHAR) AS kpi_log
  FROM kpi_accounts k
 WHERE (SELECT s.kpi_val_nr FROM kpi_snapshot s
         WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ')
           AND s.kpi_cd = 'CURR_CYCL_ID_NR') >= 5
   AND (SELECT s.kpi_val_nr FROM kpi_snapshot s
         WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ')
           AND s.kpi_cd = 'FT_SGMT_LVL_CD') IS NOT NULL
