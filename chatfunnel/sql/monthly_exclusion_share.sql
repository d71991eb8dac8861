WITH lm AS (
  SELECT DISTINCT tenant_id, lead_id, date_trunc('month', sent_at)::DATE AS month FROM messages
  WHERE lead_id IS NOT NULL AND sent_at IS NOT NULL AND trim(content, ' ') <> ''
), b AS (SELECT DISTINCT lead_id FROM (SELECT lead_id FROM blocked_leads
   UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
   UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
     ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
   WHERE p.lead_id IS NOT NULL))
SELECT tenant_id, month, count(*) AS leads,
       count(b.lead_id) AS blacklisted, count(*) - count(b.lead_id) AS clean,
       count(b.lead_id)::DOUBLE / count(*) AS share
FROM lm LEFT JOIN b USING (lead_id) GROUP BY tenant_id, month
