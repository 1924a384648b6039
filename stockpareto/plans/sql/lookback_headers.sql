-- Current headers with a ledger entry dated after the last header load minus five days.
, s AS (SELECT enterprise, max(created_at) AS since FROM table_update WHERE table_name = 'movements' GROUP BY ALL)
SELECT h.enterprise, h.poliza_ptr_id AS id_admin, h.movement_date
FROM hdr h LEFT JOIN s ON s.enterprise = h.enterprise
WHERE s.since IS NULL OR h.movement_date > s.since - INTERVAL 5 DAY
