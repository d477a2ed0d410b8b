-- Smallest positive threshold above stored qualified sales on the ladder of the stored cycle.
WITH b AS (
  SELECT c.dataset, c.accountnumber, c.kpi_val_nr AS cycle,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = c.dataset AND s.accountnumber = c.accountnumber AND s.kpi_cd = 'QLFD_SLS_AMT') AS amount
    FROM kpi_snapshot c
   WHERE c.kpi_cd = 'CURR_CYCL_ID_NR'
)
SELECT dataset, accountnumber, cycle, amount,
       (SELECT min(l.sales_threshold) FROM segment_ladder l
          WHERE l.dataset = b.dataset AND l.cycle_id = b.cycle AND l.sales_threshold > b.amount
            AND l.sales_threshold > 0) AS next_threshold
  FROM b
