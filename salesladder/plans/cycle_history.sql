WITH calendar AS (
  SELECT dataset, campnumber, enddate, row_number() OVER (PARTITION BY dataset ORDER BY campnumber) AS place FROM campaign_calendar
), past AS (
  SELECT a.*, c.campnumber AS closed, n.campnumber AS opened, CAST(c.enddate AS DATE) + 1 AS run_day,
    a.loatoassign - (o.place - n.place) AS loa, CAST(substr(n.campnumber, 6, 2) AS INT) AS nr,
    (SELECT pint FROM system_params s WHERE s.dataset = a.dataset AND s.parmcode = 'REPMR0030') AS days
  FROM kpi_accounts a
  JOIN calendar o ON o.dataset = a.dataset AND o.campnumber = a.currcamp
  JOIN calendar c ON c.dataset = a.dataset AND c.campnumber >= '2021-03' AND c.campnumber < a.currcamp
  JOIN calendar n ON n.dataset = a.dataset AND n.place = c.place + 1
), bounded AS (
  SELECT *, CAST(run_day - days AS TIMESTAMP) + INTERVAL 1 SECOND AS boundary FROM past WHERE loa IS NULL OR loa >= 0
), rolled AS (
  SELECT *, CASE
    WHEN loa BETWEEN 0 AND 2 THEN (nr - loa - 1 + 12) % 12 + 5
    WHEN lastinvoice <= boundary THEN nr + 4
    WHEN removalreason = 0 THEN (nr + 2) // 3
    WHEN EXISTS (SELECT 1 FROM invoice_journal j WHERE j.dataset = bounded.dataset AND j.invoiceaccount = bounded.accountnumber AND j.invoicetype = 1
      AND j.invoiceamount > 0 AND j.invoicedate > bounded.boundary AND j.invoicedate < CAST(bounded.run_day + 1 AS TIMESTAMP)) THEN (nr + 2) // 3
    ELSE nr + 4 END AS curr,
    CASE WHEN regexp_matches(substr(purpose, 6, 2), '^(0[1-9]|1[0-2])$') THEN CAST(substr(purpose, 6, 2) AS INT) END AS app
  FROM bounded
)
SELECT dataset, ltrim(accountnumber, ' ') AS accountnumber, closed AS closed_campaign, opened AS open_campaign, CAST(loa AS INT) AS loatoassign,
  CAST(curr AS DECIMAL(18,2)) AS curr_cycle,
  CAST(CASE WHEN curr >= 5 THEN NULL WHEN loa >= 3 AND loa <= 5 - (app - 1) % 3 THEN app + 4 WHEN curr = 1 THEN 4 ELSE curr - 1 END AS DECIMAL(18,2)) AS prev_cycle
FROM rolled
