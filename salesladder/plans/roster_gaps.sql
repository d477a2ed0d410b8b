WITH reps AS (
  SELECT r.*, g.dataset IS NOT NULL AS has_group, g.status, g.mailplan, c.kpi_val_nr AS curr, p.kpi_val_nr AS prev, p.dataset IS NOT NULL AS has_prev
  FROM rep_master r
  LEFT JOIN sales_groups g ON g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
  LEFT JOIN kpi_snapshot c ON c.dataset = r.dataset AND c.accountnumber = ltrim(r.accountnumber, ' ') AND c.kpi_cd = 'CURR_CYCL_ID_NR'
  LEFT JOIN kpi_snapshot p ON p.dataset = r.dataset AND p.accountnumber = ltrim(r.accountnumber, ' ') AND p.kpi_cd = 'PRV_CYCL_ID_NR'
)
SELECT dataset, accountnumber, 'no group' AS reason, removalreason FROM reps WHERE NOT has_group
UNION ALL SELECT dataset, accountnumber, 'group not in use', removalreason FROM reps WHERE has_group AND status IS DISTINCT FROM 0
UNION ALL SELECT dataset, accountnumber, 'no mail plan', removalreason FROM reps WHERE has_group AND mailplan IS NULL
UNION ALL SELECT dataset, accountnumber, 'no current cycle', removalreason FROM reps WHERE curr IS NULL
UNION ALL SELECT dataset, accountnumber, 'no previous cycle', removalreason FROM reps WHERE NOT has_prev
UNION ALL SELECT dataset, accountnumber, 'no ladder', removalreason FROM reps WHERE curr < 5 AND NOT EXISTS (
  SELECT 1 FROM segment_ladder l WHERE l.dataset = reps.dataset AND l.cycle_id = coalesce(reps.prev, reps.curr) AND l.sales_threshold IS NOT NULL)
UNION ALL SELECT dataset, accountnumber, 'not on work list', removalreason FROM reps WHERE NOT EXISTS (
  SELECT 1 FROM kpi_accounts a WHERE a.dataset = reps.dataset AND ltrim(a.accountnumber, ' ') = ltrim(reps.accountnumber, ' '))
