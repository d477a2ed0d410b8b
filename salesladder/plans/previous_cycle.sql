-- Previous cycle per work-list rep, from the stored current cycle.
WITH acc AS (
  SELECT k.*,
         CASE WHEN k.purpose <> chr(2) AND regexp_matches(substr(k.purpose, 6, 2), '^[0-9]{2}$')
              THEN CAST(substr(k.purpose, 6, 2) AS INTEGER) END AS app,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s
           WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ')
             AND s.kpi_cd = 'CURR_CYCL_ID_NR') AS curr
    FROM kpi_accounts k
)
SELECT dataset,
       ltrim(accountnumber, ' ') AS accountnumber,
       CAST(CASE WHEN curr >= 5 THEN NULL
                 WHEN app BETWEEN 1 AND 12 AND loatoassign >= 3 AND loatoassign <= 5 - ((app - 1) % 3) THEN app + 4
                 WHEN curr = 1 THEN 4
                 ELSE curr - 1 END AS DECIMAL(18,2)) AS kpi_val_nr,
       CAST(NULL AS VARCHAR) AS kpi_val_txt,
       currcamp AS campaign
  FROM acc
