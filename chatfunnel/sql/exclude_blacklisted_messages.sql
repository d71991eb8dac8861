SELECT * FROM messages
WHERE tenant_id = 8 AND lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM blocked_leads
   UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
   UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
     ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
   WHERE p.lead_id IS NOT NULL)
