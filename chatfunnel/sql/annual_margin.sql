SELECT r.account_id, r.year, sum(r.amount)::DECIMAL(28,2) AS gross,
  sum(r.amount)::DOUBLE * (1 - a.office_pct - a.franchise_pct) AS net_revenue,
  12 * (a.assistant_cost + a.accountant_cost + a.office_cost) AS fixed,
  net_revenue - fixed AS ebt, ebt * a.tax_pct AS tax, ebt - tax AS profit,
  CASE WHEN sum(r.amount) <> 0 THEN profit / sum(r.amount)::DOUBLE END AS margin
FROM revenue r JOIN accounts a USING (account_id)
GROUP BY r.account_id, r.year, a.office_pct, a.franchise_pct, a.assistant_cost,
  a.accountant_cost, a.office_cost, a.tax_pct
