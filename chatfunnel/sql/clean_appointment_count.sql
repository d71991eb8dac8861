WITH t0 AS (
  SELECT min(coalesce(sent_at, created_at)) AS t0 FROM messages
  WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%'
), blocked AS (
  SELECT lead_id FROM blocked_leads
  UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
  UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
    ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
  WHERE p.lead_id IS NOT NULL
)
SELECT CAST(count(DISTINCT a.appointment_id) AS BIGINT) AS n
FROM appointments a, t0
WHERE a.lead_id IS NOT NULL AND a.source ILIKE '%assistant%' AND a.created_at >= t0.t0
  AND a.lead_id NOT IN (SELECT lead_id FROM blocked WHERE lead_id IS NOT NULL)
