-- The three reappointment resets together, each with its KPI code.
WITH q AS (
    SELECT k.dataset,
           ltrim(k.accountnumber, ' ') AS accountnumber,
           k.currcamp AS campaign,
           CAST(0 AS DECIMAL(18,2)) AS kpi_value,
           CAST(NULL AS VARCHAR) AS kpi_log
      FROM kpi_accounts k
     WHERE (SELECT s.kpi_val_nr FROM kpi_snapshot s
             WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ')
               AND s.kpi_cd = 'CURR_CYCL_ID_NR') >= 5
), s AS (
    SELECT k.dataset,
           ltrim(k.accountnumber, ' ') AS accountnumber,
           k.currcamp AS campaign,
           CAST(1 AS DECIMAL(18,2)) AS kpi_value,
           CAST(NULL AS VARCHAR) AS kpi_log
      FROM kpi_accounts k
     WHERE (SELECT s.kpi_val_nr FROM kpi_snapshot s
             WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ')
               AND s.kpi_cd = 'CURR_CYCL_ID_NR') >= 5
), f AS (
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
)
SELECT dataset, accountnumber, 'QLFD_SLS_AMT' AS kpi_cd, campaign, kpi_value, kpi_log FROM q
UNION ALL
SELECT dataset, accountnumber, 'SEGMENT' AS kpi_cd, campaign, kpi_value, kpi_log FROM s
UNION ALL
SELECT dataset, accountnumber, 'FT_SGMT_LVL_CD' AS kpi_cd, campaign, kpi_value, kpi_log FROM f
