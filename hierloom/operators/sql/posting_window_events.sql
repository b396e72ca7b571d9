-- Events posted from 2026-03-02 to 2026-03-15.
SELECT * FROM change_log WHERE posted_dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
