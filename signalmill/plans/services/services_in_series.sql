-- The ids are left out: they are unique and rise with seq, but are not fixed.
-- uses: ingested
SELECT * FROM ingested
