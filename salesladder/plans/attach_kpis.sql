-- Stored current cycle and achieved sales of every work-list rep.
SELECT k.dataset, k.accountnumber,
       (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ') AND s.kpi_cd = 'CURR_CYCL_ID_NR') AS curr_cycl_id_nr,
       (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = k.dataset AND s.accountnumber = ltrim(k.accountnumber, ' ') AND s.kpi_cd = 'ACHVD_SLS_AMT') AS achvd_sls_amt
  FROM kpi_accounts k
