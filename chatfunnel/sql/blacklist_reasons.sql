WITH u AS (
  SELECT lead_id FROM messages WHERE tenant_id = 8 AND lead_id IS NOT NULL
  UNION SELECT lead_id FROM appointments WHERE lead_id IS NOT NULL
),
f AS (
  SELECT lead_id,
         lead_id IN (SELECT lead_id FROM blocked_leads) AS listed,
         lead_id IN (SELECT p.lead_id FROM prospects p JOIN phone_rules r
           ON (r.kind = 'exact' AND p.phone = r.rule)
           OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))) AS phone,
         lead_id IN (SELECT lead_id FROM lead_reviews WHERE is_real_lead = false) AS rejected
  FROM u
)
SELECT 'listed' AS reason, count(*) FILTER (WHERE listed) AS leads FROM f
UNION ALL SELECT 'phone', count(*) FILTER (WHERE phone) FROM f
UNION ALL SELECT 'rejected', count(*) FILTER (WHERE rejected) FROM f
UNION ALL SELECT 'any', count(*) FILTER (WHERE listed OR phone OR rejected) FROM f
