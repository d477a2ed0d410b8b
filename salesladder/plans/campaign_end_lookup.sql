-- End date of each work-list rep's open campaign and the day after it as text.
SELECT k.dataset, k.accountnumber, k.currcamp, c.enddate, strftime(c.enddate + 1, '%Y%m%d') AS next_day_txt
  FROM kpi_accounts k
  LEFT JOIN campaign_calendar c ON c.dataset = k.dataset AND c.campnumber = k.currcamp
