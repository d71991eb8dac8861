SELECT lead_id FROM messages WHERE tenant_id = 8 AND lead_id IS NOT NULL
UNION SELECT lead_id FROM appointments WHERE lead_id IS NOT NULL
