WITH ids AS (
  SELECT lead_id FROM blocked_leads UNION SELECT lead_id FROM lead_reviews
)
SELECT ids.lead_id,
       ids.lead_id IN (SELECT lead_id FROM blocked_leads) AS listed,
       ids.lead_id IN (SELECT lead_id FROM lead_reviews WHERE is_real_lead = false) AS rejected
FROM ids WHERE ids.lead_id IS NOT NULL
