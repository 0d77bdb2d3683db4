"""Declared schemas of every input table.

Reading with a declared schema (rather than trusting the files' footers) pins
the types the jobs rely on: money is decimal(19,4), dates are dates, and event
and load times are timestamps without a time zone.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_TOTAL = T.DecimalType(38, 4)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_DBL = T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    # staging feeds
    "claim_ledger": _schema(
        ("transaction_id", _L), ("claim_number", _S), ("reporting_company", _S),
        ("loss_date", _D), ("process_date", _TS), ("experience_product", _S),
        ("product_code", _S), ("premium_state_code", _S),
        ("transaction_category", _S), ("transaction_type", _S),
        ("transaction_amount", MONEY), ("loaded_at", _TS), ("adjuster_note", _S),
    ),
    "premium_archive": _schema(
        ("report_date", _D), ("policy_number", _S), ("policy_effective_date", _D),
        ("property_state", _S), ("total_written_premium", MONEY),
        ("unearned_written_premium", MONEY),
    ),
    "ceded_detail": _schema(
        ("financial_date", _S), ("policy_number", _S), ("policy_id", _L),
        ("ceded_written_premium", MONEY), ("ceded_earned_premium", MONEY),
        ("ceded_exp_ref_premium", MONEY), ("ceded_producer_commission", MONEY),
        ("ceded_front_fee", MONEY), ("ceded_mgmt_fee", MONEY), ("ceded_tax", MONEY),
    ),
    "ceded_deliveries": _schema(
        ("delivery_row_id", _L), ("line_id", _L), ("delivered_at", _TS), ("action", _S),
        ("financial_date", _S), ("policy_number", _S), ("ceded_written_premium", MONEY),
        ("ceded_earned_premium", MONEY), ("ceded_exp_ref_premium", MONEY),
    ),
    "xol_map_deliveries": _schema(
        ("delivered_on", _D), ("aslob_code", _S), ("common_lob_description", _S),
        ("lob_type_code", _S),
    ),
    "xol_premium": _schema(
        ("transaction_date", _TS), ("company_code", _S), ("aslob_code", _S),
        ("common_lob_description", _S), ("total_premium_amount", MONEY),
        ("affiliate_premium_amount", MONEY), ("non_affiliate_premium_amount", MONEY),
    ),
    "xol_lob_map": _schema(
        ("aslob_code", _S), ("common_lob_description", _S), ("lob_type_code", _S),
    ),
    # warehouse facts
    "premium_facts": _schema(
        ("accounting_period_key", _I), ("source_system_key", _I), ("policy_key", _L),
        ("policy_number", _S), ("premium_state_code", _S), ("reporting_company", _S),
        ("aslob_key", _I), ("coverage_key", _I), ("written_premium_amount", MONEY),
        ("earned_premium_amount", MONEY),
    ),
    "claim_facts": _schema(
        ("accounting_period_key", _I), ("source_system_key", _I), ("policy_key", _L),
        ("claim_number", _S), ("reporting_company", _S), ("premium_state_code", _S),
        ("coverage_key", _I), ("paid_loss_amount", MONEY), ("paid_dcc_amount", MONEY),
        ("paid_ano_amount", MONEY), ("case_loss_amount", MONEY),
        ("case_dcc_amount", MONEY), ("case_ano_amount", MONEY),
    ),
    "fee_facts": _schema(
        ("accounting_period_key", _I), ("source_system_key", _I), ("policy_key", _L),
        ("policy_number", _S), ("reporting_company", _S), ("aslob_key", _I),
        ("commission_paid_amount", MONEY), ("fees_amount", MONEY),
        ("taxes_amount", MONEY),
    ),
    # warehouse dimensions
    "claim_versions": _schema(
        ("claim_version_key", _L), ("claim_number", _S), ("loss_date_key", _I),
        ("valid_from", _D), ("valid_to", _D),
    ),
    "policy_dim": _schema(
        ("policy_key", _L), ("policy_number", _S), ("policy_id", _L),
        ("business_type", _S), ("effective_date", _D), ("reporting_company", _S),
    ),
    "aslob_dim": _schema(
        ("aslob_key", _I), ("aslob_code", _S), ("aslob_description", _S),
    ),
    "coverage_dim": _schema(
        ("coverage_key", _I), ("product_code", _S), ("experience_product", _S),
        ("lob_type_code", _S), ("subline_code", _S),
    ),
    # business reviews
    "businesses": _schema(
        ("business_id", _L), ("name", _S), ("city", _S), ("postal_code", _S),
        ("categories", T.ArrayType(_S)), ("weekly_hours", _I), ("is_open", _I), ("stars", _DBL),
    ),
    "reviews": _schema(
        ("review_id", _L), ("business_id", _L), ("user_id", _L), ("review_date", _D),
        ("stars", _I), ("text", _S),
    ),
    # general tables used as stand-ins for the review and event data sets
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _DBL),
        ("c_mktsegment", _S),
    ),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
        ("o_totalprice", _DBL), ("o_orderdate", _TS), ("o_orderpriority", _S),
    ),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
        ("p_size", _I), ("p_retailprice", _DBL),
    ),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
        ("value", _DBL), ("props", _S),
    ),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L),
    ),
}

# Tables of the insurance accounting data set, in profiling order.
AUDIT_TABLES = (
    "claim_ledger", "premium_archive", "ceded_detail", "xol_premium", "xol_lob_map",
    "premium_facts", "claim_facts", "fee_facts", "claim_versions", "policy_dim",
    "aslob_dim", "coverage_dim",
)
