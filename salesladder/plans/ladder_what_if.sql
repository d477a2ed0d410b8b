WITH stored AS (
  SELECT a.dataset, a.removalreason,
    (SELECT max(kpi_val_nr) FROM kpi_snapshot k WHERE k.dataset = a.dataset AND k.accountnumber = ltrim(a.accountnumber, ' ') AND kpi_cd = 'PRV_CYCL_ID_NR') AS prev,
    (SELECT max(kpi_val_nr) FROM kpi_snapshot k WHERE k.dataset = a.dataset AND k.accountnumber = ltrim(a.accountnumber, ' ') AND kpi_cd = 'CURR_CYCL_ID_NR') AS curr,
    (SELECT max(kpi_val_nr) FROM kpi_snapshot k WHERE k.dataset = a.dataset AND k.accountnumber = ltrim(a.accountnumber, ' ') AND kpi_cd = 'QLFD_SLS_AMT') AS q
  FROM kpi_accounts a
), graded AS (
  SELECT s.*, coalesce(prev, curr) AS cycle, change,
    (SELECT max(rep_segment) + 1 FROM segment_ladder l WHERE l.dataset = s.dataset AND l.cycle_id = coalesce(prev, curr) AND q IS NOT NULL
      AND l.sales_threshold * (100 + change) <= 100 * greatest(q, 0)) AS tier,
    (SELECT max(rep_segment) + 1 FROM segment_ladder l WHERE l.dataset = s.dataset AND l.cycle_id = coalesce(prev, curr) AND q IS NOT NULL
      AND l.sales_threshold <= greatest(q, 0)) AS now
  FROM stored s, (SELECT unnest([-20, -10, 0, 10, 20]) AS change) WHERE curr < 5
)
SELECT dataset, cycle, change, tier, count(*) AS reps, count(*) FILTER (removalreason = 0) AS active_reps,
  count(*) FILTER (tier > now) AS rising, count(*) FILTER (tier < now) AS falling
FROM graded GROUP BY ALL
