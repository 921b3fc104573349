-- Each fact row once for every rule that it breaks.
WITH broken (table_name, row_id, rule) AS (
    SELECT 'fact_shipment', shipment_id, 'weight_positive' FROM fact_shipment
    WHERE weight_grams <= 0
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'value_not_negative' FROM fact_shipment
    WHERE declared_value < 0
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'cost_not_negative' FROM fact_shipment
    WHERE shipping_cost < 0
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'zones_positive' FROM fact_shipment
    WHERE zone_count <= 0
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'status_known' FROM fact_shipment
    WHERE status NOT IN ('in_transit', 'delivered', 'delayed', 'lost', 'returned')
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'delivered_after_shipped' FROM fact_shipment
    WHERE delivered_at < shipped_at
    UNION ALL
    SELECT 'fact_scan_event', scan_id, 'sequence_positive' FROM fact_scan_event
    WHERE scan_sequence <= 0
    UNION ALL
    SELECT 'fact_scan_event', scan_id, 'scan_type_known' FROM fact_scan_event
    WHERE scan_type NOT IN ('accepted', 'departed', 'arrived', 'out_for_delivery', 'delivered', 'exception')
)
SELECT * FROM broken
