SELECT DISTINCT lead_id FROM appointments
WHERE lead_id IS NOT NULL AND source ILIKE '%assistant%'
