-- Rows of market M2 of the invoice journal.
SELECT dataset, invoiceaccount, invoicedate, invoiceamount, invoicetype, purpose, awardsales
  FROM invoice_journal
 WHERE dataset = 'M2'
