WITH f AS (
  SELECT tenant_id, lead_id, min(coalesce(sent_at, created_at)) AS first_ad FROM messages
  WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%' AND coalesce(sent_at, created_at) IS NOT NULL
    AND lead_id NOT IN (SELECT lead_id FROM blocked_leads
   UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
   UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
     ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
   WHERE p.lead_id IS NOT NULL)
  GROUP BY tenant_id, lead_id
)
SELECT tenant_id, date_trunc('week', first_ad)::DATE AS week, count(*) AS leads,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM appointments a WHERE a.lead_id = f.lead_id AND a.source ILIKE '%assistant%'
      AND a.created_at >= f.first_ad AND a.created_at <= f.first_ad + INTERVAL 30 DAY)) AS booked_30d,
  booked_30d::DOUBLE / leads AS rate
FROM f GROUP BY tenant_id, week
