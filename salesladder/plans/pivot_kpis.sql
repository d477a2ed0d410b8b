-- The KPI snapshot as one wide row per market and account.
SELECT dataset, accountnumber,
       max(CASE WHEN kpi_cd = 'CURR_CYCL_ID_NR' THEN kpi_val_nr END) AS curr_cycl_id_nr,
       max(CASE WHEN kpi_cd = 'PRV_CYCL_ID_NR' THEN kpi_val_nr END) AS prv_cycl_id_nr,
       max(CASE WHEN kpi_cd = 'ACHVD_SLS_AMT' THEN kpi_val_nr END) AS achvd_sls_amt,
       max(CASE WHEN kpi_cd = 'ACHVD_SGMT_LVL_CD' THEN kpi_val_nr END) AS achvd_sgmt_lvl_cd,
       max(CASE WHEN kpi_cd = 'NXT_LVL_SLS_AMT' THEN kpi_val_nr END) AS nxt_lvl_sls_amt,
       max(CASE WHEN kpi_cd = 'NEW_SGMT_LVL_DT' THEN kpi_val_nr END) AS new_sgmt_lvl_dt,
       max(CASE WHEN kpi_cd = 'NEW_SGMT_LVL_DT' THEN kpi_val_txt END) AS new_sgmt_lvl_dt_txt,
       max(CASE WHEN kpi_cd = 'QLFD_SLS_AMT' THEN kpi_val_nr END) AS qlfd_sls_amt,
       max(CASE WHEN kpi_cd = 'SEGMENT' THEN kpi_val_nr END) AS segment,
       max(CASE WHEN kpi_cd = 'FT_SGMT_LVL_CD' THEN kpi_val_nr END) AS ft_sgmt_lvl_cd
  FROM kpi_snapshot
 WHERE kpi_cd IN ('CURR_CYCL_ID_NR', 'PRV_CYCL_ID_NR', 'ACHVD_SLS_AMT', 'ACHVD_SGMT_LVL_CD', 'NXT_LVL_SLS_AMT',
                  'NEW_SGMT_LVL_DT', 'QLFD_SLS_AMT', 'SEGMENT', 'FT_SGMT_LVL_CD')
 GROUP BY dataset, accountnumber
