WITH marked AS (
  SELECT lead_id FROM blocked_leads
  UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
  UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
    ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
), margins AS (
  SELECT r.account_id, r.year, gross, (gross * (1 - office_pct - franchise_pct)
    - 12 * (assistant_cost + accountant_cost + office_cost)) * (1 - tax_pct) AS profit,
    profit / nullif(gross, 0) AS margin, avg_sale * commission_pct * margin AS net_per_sale
  FROM (SELECT account_id, year, sum(amount)::DOUBLE AS gross FROM revenue GROUP BY ALL) r JOIN accounts USING (account_id)
), f AS (
  SELECT tenant_id, lead_id, min(coalesce(sent_at, created_at)) AS t0 FROM messages
  WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%' AND coalesce(sent_at, created_at) IS NOT NULL
  GROUP BY ALL
), m AS (
  SELECT tenant_id AS account_id, date_trunc('month', t0)::DATE AS month, count(*) AS ad_leads,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM marked k WHERE k.lead_id = f.lead_id) AND EXISTS (
      SELECT 1 FROM appointments a WHERE a.lead_id = f.lead_id AND a.source ILIKE '%assistant%' AND a.created_at >= t0)) AS booked
  FROM f GROUP BY ALL
)
SELECT m.account_id, month, ad_leads, ad_leads * cost_per_lead AS cost, booked, ad_leads * cost_per_lead / nullif(booked, 0) AS cost_per_booking,
  booked / nullif(appts_per_sale, 0) * net_per_sale AS gain, gain - ad_leads * cost_per_lead AS net
FROM m JOIN accounts USING (account_id) LEFT JOIN margins ON margins.account_id = m.account_id AND year = year(month)
