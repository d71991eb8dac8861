WITH rates AS (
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
), margins AS (
  SELECT r.account_id, r.year, gross, (gross * (1 - office_pct - franchise_pct)
    - 12 * (assistant_cost + accountant_cost + office_cost)) * (1 - tax_pct) AS profit,
    profit / nullif(gross, 0) AS margin, avg_sale * commission_pct * margin AS net_per_sale
  FROM (SELECT account_id, year, sum(amount)::DOUBLE AS gross FROM revenue GROUP BY ALL) r JOIN accounts USING (account_id)
), hours AS (
  SELECT a.account_id, month, sum(hours)::DOUBLE AS hours_saved FROM activity a
  WHERE kind IN ('read', 'write', 'document')
    AND EXISTS (SELECT 1 FROM margins g WHERE g.account_id = a.account_id AND g.year = year(a.month))
  GROUP BY ALL
), cells AS (
  SELECT account_id, month FROM hours
  UNION SELECT tenant_id, month FROM rates WHERE tenant_id IN (SELECT account_id FROM accounts)
), wide AS (
  SELECT c.account_id, c.month, h.hours_saved, CASE WHEN h.account_id IS NOT NULL THEN g.profit / nullif(work_hours, 0) END AS hourly,
    hours_saved * hourly AS time_value, time_value / nullif(service_fee, 0) AS time_coverage, g.margin,
    g.net_per_sale, g.net_per_sale / nullif(service_fee, 0) AS sale_coverage,
    r.leads, r.booked, r.appt_rate, appts_per_sale / nullif(r.appt_rate, 0) AS leads_for_sale,
    CASE WHEN r.month IS NOT NULL AND g.year IS NOT NULL THEN lead_volume * cost_per_lead END AS marketing,
    CASE WHEN g.year IS NOT NULL THEN lead_volume * r.appt_rate END AS appts,
    appts / nullif(appts_per_sale, 0) AS sales, sales * g.net_per_sale AS gain,
    gain - marketing AS net_before_fee, net_before_fee - service_fee AS net_after_fee, service_fee
  FROM cells c LEFT JOIN accounts a ON a.account_id = c.account_id
  LEFT JOIN hours h ON h.account_id = c.account_id AND h.month = c.month
  LEFT JOIN rates r ON r.tenant_id = c.account_id AND r.month = c.month
  LEFT JOIN margins g ON g.account_id = c.account_id AND g.year = year(c.month)
)
SELECT account_id, month, unnest(['hours_saved', 'hourly', 'time_value', 'time_coverage', 'margin', 'leads', 'booked', 'appt_rate',
    'marketing', 'appts', 'service_fee', 'net_per_sale', 'sale_coverage', 'leads_for_sale', 'sales', 'gain', 'net_before_fee', 'net_after_fee']) AS figure,
  unnest([hours_saved, hourly, time_value, time_coverage, margin, leads, booked, appt_rate,
    marketing, appts, service_fee, net_per_sale, sale_coverage, leads_for_sale, sales, gain, net_before_fee, net_after_fee]::DOUBLE[]) AS value,
  unnest([i > 11 FOR i IN range(1, 19)]) AS assumed
FROM wide
