-- uses: shipment_follow_up
SELECT patient_id, pharmacy, max(ship_date) AS last_ship_date,
       (DATE '2021-06-30' - (last_ship_date + 89))::INT AS lapsed_days
FROM shipment_follow_up
WHERE ship_date <= DATE '2021-06-30' AND next_stop_date IS NULL
GROUP BY patient_id, pharmacy
HAVING lapsed_days > 0
