SELECT * FROM messages WHERE tenant_id = 8 AND lead_id IS NOT NULL
