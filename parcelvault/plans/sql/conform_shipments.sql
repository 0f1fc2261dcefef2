SELECT shipment_key, tracking_number, ship_date_key, CAST(NULL AS INTEGER) AS delivery_date_key,
  origin_address_key, dest_address_key, sender_customer_key, receiver_customer_key, carrier_key,
  service_type_key, package_type_key, status_key, weight_kg, declared_value_usd,
  CAST(NULL AS DOUBLE) AS shipping_cost_usd, 0.0 AS insurance_cost_usd, distance_km,
  CAST(NULL AS INTEGER) AS transit_days_planned, transit_days_actual, delivery_attempts,
  false AS is_return, false AS is_damaged, false AS is_lost
FROM shipment_feed
