-- uses: shipment_follow_up
SELECT patient_id, pharmacy,
       row_number() OVER (PARTITION BY patient_id, pharmacy ORDER BY min(ship_date))::INT AS stint,
       min(ship_date) AS start_date, next_stop_date AS end_date, count(*) AS shipments
FROM shipment_follow_up
GROUP BY patient_id, pharmacy, next_stop_date
