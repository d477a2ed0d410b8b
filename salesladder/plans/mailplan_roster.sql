-- Reps of mail plan MP1's sales groups in use.
SELECT r.dataset, ltrim(r.accountnumber, ' ') AS accountnumber, r.loatoassign, r.removalreason, r.reappcamp
    FROM rep_master r
   WHERE EXISTS (SELECT 1 FROM sales_groups g
                  WHERE g.dataset = r.dataset AND g.level = r.grouplevel AND g.levelcode = r.groupcode
                    AND g.status = 0 AND g.mailplan = 'MP1')
