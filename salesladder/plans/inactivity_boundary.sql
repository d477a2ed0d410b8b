-- Each work-list rep with its market's inactivity boundary (run date 2021-11-15).
SELECT k.dataset, k.accountnumber,
       (SELECT CAST(DATE '2021-11-15' - p.pint AS TIMESTAMP) + INTERVAL 1 SECOND
          FROM system_params p WHERE p.dataset = k.dataset AND p.parmcode = 'REPMR0030') AS boundary
  FROM kpi_accounts k
