-- The work list with the trimmed key and empty markers as NULL.
SELECT dataset, accountnumber, ltrim(accountnumber, ' ') AS account_key, loatoassign, lastinvoice, removalreason,
       NULLIF(currcamp, '') AS currcamp,
       NULLIF(lastcampend, '') AS lastcampend,
       CASE WHEN purpose = chr(2) THEN NULL ELSE NULLIF(purpose, '') END AS purpose,
       NULLIF(reappcamp, '') AS reappcamp
  FROM kpi_accounts
