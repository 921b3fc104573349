-- The shipments whose date key is replaced by that of the calendar day on which they shipped.
SELECT shipment_id, shipped_at, fact_shipment.date_key AS former_date_key, dim_date.date_key
FROM fact_shipment
JOIN dim_date ON full_date = (shipped_at AT TIME ZONE 'UTC')::DATE
WHERE fact_shipment.date_key != dim_date.date_key
