-- Award sales per market and trimmed account over campaigns 2021-08..2021-10.
SELECT dataset, ltrim(accountnumber, ' ') AS accountnumber, CAST(sum(awardsales) AS DECIMAL(18,2)) AS total
  FROM campaign_sales
 WHERE campaign BETWEEN '2021-08' AND '2021-10'
 GROUP BY dataset, ltrim(accountnumber, ' ')
