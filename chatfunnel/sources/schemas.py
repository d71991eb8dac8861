"""Declared schemas of the CRM tables the library reads.

Every column is nullable: the source systems give no guarantees beyond the keys.
Readers cast to these types and reject inputs that lack a required column.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS, D, B, I = (T.LongType(), T.StringType(), T.TimestampNTZType(),
                     T.DoubleType(), T.BooleanType(), T.IntegerType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


MESSAGES = _schema(("message_id", L), ("lead_id", L), ("tenant_id", L), ("content", S),
                   ("sender_type", S), ("origin", S), ("sent_at", TS), ("created_at", TS))
APPOINTMENTS = _schema(("appointment_id", L), ("lead_id", L), ("source", S), ("created_at", TS))
PROSPECTS = _schema(("prospect_id", L), ("lead_id", L), ("phone", S))
PROJECTS = _schema(("project_id", L), ("tenant_id", L), ("name", S), ("status", I),
                   ("deleted_at", TS), ("created_at", TS))
BLOCKED_LEADS = _schema(("lead_id", L), ("reason", S))
LEAD_REVIEWS = _schema(("lead_id", L), ("is_real_lead", B), ("category", S))
PHONE_RULES = _schema(("rule", S), ("kind", S))
ACCOUNTS = _schema(("account_id", L), *[(c, D) for c in (
    "office_pct", "franchise_pct", "tax_pct", "assistant_cost", "accountant_cost",
    "office_cost", "work_hours", "avg_sale", "commission_pct", "service_fee",
    "lead_volume", "cost_per_lead", "appts_per_sale")])
REVENUE = _schema(("entry_id", L), ("account_id", L), ("year", I), ("amount", T.DecimalType(18, 2)))
ACTIVITY = _schema(("entry_id", L), ("account_id", L), ("month", T.DateType()), ("kind", S),
                   ("hours", T.DecimalType(18, 4)))
LEAD_PROFILES = _schema(("profile_id", L), ("lead_id", L), ("full_name", S), ("training_use", B))
FX_RATES = _schema(("currency", S), ("rate", D))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "messages": MESSAGES,
    "appointments": APPOINTMENTS,
    "prospects": PROSPECTS,
    "projects": PROJECTS,
    "blocked_leads": BLOCKED_LEADS,
    "lead_reviews": LEAD_REVIEWS,
    "phone_rules": PHONE_RULES,
    "accounts": ACCOUNTS,
    "revenue": REVENUE,
    "activity": ACTIVITY,
    "fx_rates": FX_RATES,
    "contact_messages": MESSAGES,
    "lead_profiles": LEAD_PROFILES,
}

# Columns a reader insists on; optional columns (free-text reasons and
# categories) are filled with nulls when a source lacks them.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "blocked_leads": {"reason"},
    "lead_reviews": {"category"},
}
