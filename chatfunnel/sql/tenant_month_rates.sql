WITH lm AS (
  SELECT DISTINCT tenant_id, lead_id, date_trunc('month', sent_at)::DATE AS month,
    lead_id IN (SELECT lead_id FROM blocked_leads
   UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
   UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
     ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
   WHERE p.lead_id IS NOT NULL) AS blocked
  FROM messages
  WHERE lead_id IS NOT NULL AND sent_at IS NOT NULL AND trim(content, ' ') <> ''
), bk AS (
  SELECT DISTINCT lead_id, date_trunc('month', created_at)::DATE AS month FROM appointments
  WHERE lead_id IS NOT NULL AND source ILIKE '%assistant%'
)
SELECT lm.tenant_id, lm.month, count(*) FILTER (NOT blocked) AS leads, count(bk.lead_id) FILTER (NOT blocked) AS booked,
       (count(bk.lead_id) FILTER (NOT blocked))::DOUBLE / nullif(count(*) FILTER (NOT blocked), 0) AS appt_rate
FROM lm LEFT JOIN bk ON lm.lead_id = bk.lead_id AND lm.month = bk.month
GROUP BY lm.tenant_id, lm.month
