-- Whether each work-list rep has a positive type-1 invoice after its market's inactivity boundary.
WITH b AS (
  SELECT k.dataset, k.accountnumber,
         (SELECT CAST(DATE '2021-11-15' - p.pint AS TIMESTAMP) + INTERVAL 1 SECOND
            FROM system_params p WHERE p.dataset = k.dataset AND p.parmcode = 'REPMR0030') AS boundary
    FROM kpi_accounts k
)
SELECT dataset, accountnumber,
       EXISTS (SELECT 1 FROM invoice_journal i
                WHERE i.dataset = b.dataset AND i.invoiceaccount = b.accountnumber AND i.invoicedate > b.boundary
                  AND i.invoiceamount > 0 AND i.invoicetype = 1) AS recent_invoice
  FROM b
