SELECT appointment_id, lead_id, source, created_at FROM appointments
WHERE lead_id IS NOT NULL AND source ILIKE '%assistant%'
