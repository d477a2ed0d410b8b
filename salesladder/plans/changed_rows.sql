-- Stored tiers (old SEGMENT, new ACHVD_SGMT_LVL_CD) kept by the nvl change rule or because the rep is active.
WITH keys AS (
  SELECT DISTINCT dataset, accountnumber FROM kpi_snapshot WHERE kpi_cd IN ('SEGMENT', 'ACHVD_SGMT_LVL_CD')
), w AS (
  SELECT k.dataset, k.accountnumber,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = k.dataset AND s.accountnumber = k.accountnumber AND s.kpi_cd = 'SEGMENT') AS old_value,
         (SELECT s.kpi_val_nr FROM kpi_snapshot s WHERE s.dataset = k.dataset AND s.accountnumber = k.accountnumber AND s.kpi_cd = 'ACHVD_SGMT_LVL_CD') AS new_value,
         EXISTS (SELECT 1 FROM rep_master r WHERE r.dataset = k.dataset AND ltrim(r.accountnumber, ' ') = k.accountnumber
                    AND r.removalreason = 0) AS active
    FROM keys k
)
SELECT dataset, accountnumber, old_value, new_value, active
  FROM w
 WHERE coalesce(old_value, -1) <> coalesce(new_value, -1) OR active
