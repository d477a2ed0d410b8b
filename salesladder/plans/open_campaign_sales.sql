-- Award sales of journal lines booked to each work-list rep's open campaign (raw key).
SELECT k.dataset, k.accountnumber,
       CAST(coalesce((SELECT sum(i.awardsales) FROM invoice_journal i
                       WHERE i.dataset = k.dataset AND i.invoiceaccount = k.accountnumber
                         AND i.purpose = NULLIF(k.currcamp, '')), 0) AS DECIMAL(18,2)) AS open_sales
  FROM kpi_accounts k
