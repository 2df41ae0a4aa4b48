-- Has-any flags as '1'/'0' text; NULL stays NULL.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CASE WHEN pri_overdue_accounts > 0 THEN '1' WHEN pri_overdue_accounts IS NOT NULL THEN '0' END AS pri_overdue_accounts_pos,
  CASE WHEN sec_accounts > 0 THEN '1' WHEN sec_accounts IS NOT NULL THEN '0' END AS sec_accounts_pos,
  CASE WHEN sec_active_accounts > 0 THEN '1' WHEN sec_active_accounts IS NOT NULL THEN '0' END AS sec_active_accounts_pos,
  CASE WHEN sec_overdue_accounts > 0 THEN '1' WHEN sec_overdue_accounts IS NOT NULL THEN '0' END AS sec_overdue_accounts_pos,
  CASE WHEN delinquent_accounts_6m > 0 THEN '1' WHEN delinquent_accounts_6m IS NOT NULL THEN '0' END AS delinquent_accounts_6m_pos,
  CASE WHEN inquiries > 0 THEN '1' WHEN inquiries IS NOT NULL THEN '0' END AS inquiries_pos,
  CASE WHEN pri_balance > 0 THEN '1' WHEN pri_balance IS NOT NULL THEN '0' END AS pri_balance_pos,
  CASE WHEN pri_disbursed > 0 THEN '1' WHEN pri_disbursed IS NOT NULL THEN '0' END AS pri_disbursed_pos,
  CASE WHEN pri_sanctioned > 0 THEN '1' WHEN pri_sanctioned IS NOT NULL THEN '0' END AS pri_sanctioned_pos,
  CASE WHEN pri_instalment > 0 THEN '1' WHEN pri_instalment IS NOT NULL THEN '0' END AS pri_instalment_pos,
  CASE WHEN sec_balance > 0 THEN '1' WHEN sec_balance IS NOT NULL THEN '0' END AS sec_balance_pos,
  CASE WHEN sec_disbursed > 0 THEN '1' WHEN sec_disbursed IS NOT NULL THEN '0' END AS sec_disbursed_pos,
  CASE WHEN sec_sanctioned > 0 THEN '1' WHEN sec_sanctioned IS NOT NULL THEN '0' END AS sec_sanctioned_pos,
  CASE WHEN sec_instalment > 0 THEN '1' WHEN sec_instalment IS NOT NULL THEN '0' END AS sec_instalment_pos
FROM la
