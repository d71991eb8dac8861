WITH b AS (
  SELECT DISTINCT appointment_id, lead_id, date_trunc('month', created_at)::DATE AS month
  FROM appointments WHERE lead_id IS NOT NULL AND source ILIKE '%assistant%'
), o AS (SELECT * FROM b WHERE lead_id NOT IN (SELECT lead_id FROM messages WHERE lead_id IS NOT NULL))
SELECT b.month,
  (SELECT count(DISTINCT appointment_id) FROM o WHERE o.month = b.month) AS bookings,
  (SELECT count(DISTINCT lead_id) FROM o WHERE o.month = b.month) AS leads,
  (SELECT count(DISTINCT appointment_id) FROM o WHERE o.month = b.month)::DOUBLE
    / count(DISTINCT b.appointment_id) AS share
FROM b GROUP BY b.month
