-- uses: union_feeds, saved_cursors
SELECT feed, batch + 1 AS batch, f.* EXCLUDE (feed)
FROM union_feeds f JOIN saved_cursors USING (feed)
WHERE date_key > at_date
   OR date_key = at_date AND col_time > at_time
   OR date_key = at_date AND col_time = at_time AND col_nfno > at_invoice
