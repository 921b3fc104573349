-- Each parcel's draw and the carrier quota that it falls in.
SELECT shipment_id, draw,
    coalesce(list_position(
        [draw / 4294967296 < cutoff FOR cutoff IN [0.34, 0.60, 0.74, 0.85, 0.92, 0.96, 0.985, 0.995]], true
    ), 9) AS quota,
    carrier_key
FROM (SELECT *, ('0x' || left(md5('carrier:' || tracking_number), 8))::BIGINT AS draw FROM fact_shipment)
