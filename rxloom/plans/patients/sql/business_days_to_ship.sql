-- uses: referral_statuses, calendar_days
WITH referrals AS (
    SELECT patient_id, referral_date, pharmacy,
           min(status_date) FILTER (
               status = 'SHIPPED' AND status_date BETWEEN referral_date AND DATE '2021-06-30'
           ) AS first_ship_date
    FROM referral_statuses
    WHERE referral_date <= DATE '2021-06-30'
    GROUP BY ALL
)
SELECT patient_id, referral_date, pharmacy, due.day AS due_date, first_ship_date,
       (shipped.business_days_so_far - referred.business_days_so_far)::INT AS business_days,
       if(first_ship_date IS NULL,
          if(due.day < DATE '2021-06-30', 'overdue', 'waiting'),
          if(first_ship_date <= due.day, 'on_time', 'late')) AS outcome
FROM referrals
JOIN calendar_days referred ON referred.day = referral_date
JOIN calendar_days due
  ON due.is_business_day AND due.business_days_so_far = referred.business_days_so_far + 10
LEFT JOIN calendar_days shipped ON shipped.day = first_ship_date
