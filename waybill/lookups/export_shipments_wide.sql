-- Each shipment whose keys all exist, with the attributes of its dimensions.
SELECT shipment_id, tracking_number, shipped_at, status, shipping_cost, full_date, is_peak_season, carrier_code,
    service_code, customer_name, segment, o.facility_code AS origin_code, o.region AS origin_region,
    d.facility_code AS dest_code, d.region AS dest_region,
    epoch_us(delivered_at) - epoch_us(shipped_at) AS transit_micros,
    transit_micros > sla_hours * 3600000000 AS sla_breached
FROM fact_shipment
JOIN dim_date USING (date_key)
JOIN dim_carrier USING (carrier_key)
JOIN dim_service_level USING (service_key)
JOIN dim_customer USING (customer_key)
JOIN dim_facility o ON o.facility_key = origin_facility_key
JOIN dim_facility d ON d.facility_key = dest_facility_key
