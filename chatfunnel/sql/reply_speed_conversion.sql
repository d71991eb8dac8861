WITH marked AS (
  SELECT lead_id FROM blocked_leads
  UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
  UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
    ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
), said AS (
  SELECT tenant_id, lead_id, sent_at, lower(trim(sender_type, ' ')) AS who FROM messages
  WHERE lead_id IS NOT NULL AND sent_at IS NOT NULL
), f AS (
  SELECT tenant_id, lead_id, min(sent_at) AS t0 FROM said
  WHERE who IN ('lead', 'prospecto') AND NOT EXISTS (SELECT 1 FROM marked m WHERE m.lead_id = said.lead_id)
  GROUP BY tenant_id, lead_id
), r AS (
  SELECT f.*, (SELECT min(s.sent_at) FROM said s WHERE s.tenant_id = f.tenant_id AND s.lead_id = f.lead_id
               AND s.who = 'bot' AND s.sent_at > f.t0) AS reply,
    EXISTS (SELECT 1 FROM appointments a WHERE a.lead_id = f.lead_id
            AND a.created_at BETWEEN f.t0 AND f.t0 + INTERVAL 30 DAY) AS done
  FROM f
)
SELECT tenant_id, date_trunc('month', t0)::DATE AS month,
  CASE WHEN reply IS NULL THEN 'never' WHEN reply - t0 <= INTERVAL 3600 SECOND THEN 'hour'
       WHEN reply - t0 <= INTERVAL 86400 SECOND THEN 'day' ELSE 'later' END AS speed,
  count(*) AS leads, count(*) FILTER (done) AS booked, booked::DOUBLE / leads AS rate
FROM r GROUP BY ALL
