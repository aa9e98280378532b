"""Declared input schemas: the columns and types each raw table must carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, L, I, D, SH, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.ShortType(), T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", L),
        T.StructField("order_id", S),
        T.StructField("line_no", I),
        T.StructField("user_id", S),
        T.StructField("status", S),
        T.StructField("channel_attr", S),
        T.StructField("product_id", I),
        T.StructField("product_name", S),
        T.StructField("category_l1", S),
        T.StructField("category_l2", S),
        T.StructField("category_l3", S),
        T.StructField("subject", S),
        T.StructField("strategy_type", S),
        T.StructField("paid_time", TS),
        T.StructField("line_amount", D),
        T.StructField("list_price", D),
        T.StructField("order_amount", D),
        T.StructField("received_amount", D),
        T.StructField("is_test_user", SH),
        T.StructField("is_normal_price", SH),
        T.StructField("team_names", T.ArrayType(S)),
        T.StructField("grade_name", S),
        T.StructField("pay_status", S),
        T.StructField("strategy_tag", S),
        T.StructField("loaded_at", TS),
    ]
)

ACTIVITY_DAY = T.StructType(
    [T.StructField("day", I), T.StructField("user_id", S), T.StructField("channel_attr", S)]
    + [T.StructField(c, S) for c in ("grade_name", "pay_status_month", "pay_status_day", "strategy_tag_month",
                                     "strategy_tag_l2_month", "eligibility_month")]
    + [T.StructField(c, D) for c in ("paid_amount", "plan_amount", "nonplan_amount")]
)

BEHAVIOR_DAY = T.StructType(
    [T.StructField("day", I), T.StructField("user_id", S)]
    + [T.StructField(c, S) for c in ("app_product", "client_os", "role", "user_kind")]
    + [T.StructField(c, SH) for c in ("is_test_user", "is_learn_active", "is_valid_video")]
    + [T.StructField(c, I) for c in ("learn_sessions", "learn_topics", "app_seconds", "video_starts", "video_completes",
                                     "attentive_views", "video_seconds", "exercise_cnt", "exercise_done",
                                     "problem_cnt", "practice_seconds")]
    + [T.StructField("problem_correct_rate", D)]
)

REGISTRATIONS = T.StructType(
    [T.StructField("user_id", S), T.StructField("day", I), T.StructField("user_sk", L),
     T.StructField("regist_time", TS)]
    + [T.StructField(c, S) for c in ("platform", "channel_l1", "channel_l2", "channel_l3")]
)

CRM_ORDERS = T.StructType(
    [T.StructField("order_id", S), T.StructField("user_id", S), T.StructField("status", S),
     T.StructField("pay_time", TS), T.StructField("amount", D), T.StructField("is_test", B)]
    + [T.StructField(c, L) for c in ("workplace_id", "department_id", "regiment_id", "heads_id", "team_id",
                                     "worker_id")]
    + [T.StructField("worker_name", S), T.StructField("in_salary", I), T.StructField("product_l3", S)]
)

ORG_UNITS = T.StructType(
    [T.StructField("unit_id", L), T.StructField("parent_id", L), T.StructField("level", S), T.StructField("name", S)]
)

ORDER_TEAMS = T.StructType([T.StructField("order_id", S), T.StructField("team_id", L)])

CALLS = T.StructType(
    [T.StructField("action_id", S), T.StructField("user_id", S), T.StructField("worker_id", L),
     T.StructField("call_created_at", TS), T.StructField("is_connect", I), T.StructField("is_valid_connect", I),
     T.StructField("call_seconds", I)]
)

LEADS = T.StructType(
    [T.StructField("lead_id", S), T.StructField("user_id", S), T.StructField("wecom_open_id", S),
     T.StructField("worker_id", L), T.StructField("channel_id", I), T.StructField("workplace_id", L),
     T.StructField("regiment_id", L), T.StructField("created_at", TS), T.StructField("expires_at", TS),
     T.StructField("claim_type", S), T.StructField("reject_reason", S)]
)

CONTACT_LOG = T.StructType(
    [T.StructField("external_user_id", S), T.StructField("user_id", S), T.StructField("change_type", S),
     T.StructField("worker_id", L), T.StructField("channel_id", I), T.StructField("source", I),
     T.StructField("created_at", TS)]
)

SERVICE_INTERVALS = T.StructType(
    [T.StructField("interval_id", L), T.StructField("user_id", S), T.StructField("team_id", L),
     T.StructField("start_time", TS), T.StructField("end_time", TS), T.StructField("deleted_at", TS)]
)

EFFORT_FACTS = T.StructType(
    [T.StructField("day", DT)]
    + [T.StructField(c, S) for c in ("team_id", "salesperson_id", "user_id", "stage", "grade", "user_layer")]
    + [T.StructField(c, I) for c in ("clue_receipts", "outbound_calls", "connected_calls", "wecom_interactions",
                                     "followed_up")]
    + [T.StructField("call_minutes", D)]
)

DAILY_TARGETS = T.StructType(
    [T.StructField("channel", S), T.StructField("date_sk", I), T.StructField("month_total_target", D),
     T.StructField("cumulative_target_revenue", D), T.StructField("cumulative_real_revenue", D),
     T.StructField("updated_at", TS)]
)

DECLARED = {
    "order_lines": ORDER_LINES,
    "activity_day": ACTIVITY_DAY,
    "behavior_day": BEHAVIOR_DAY,
    "registrations": REGISTRATIONS,
    "crm_orders": CRM_ORDERS,
    "org_units": ORG_UNITS,
    "calls": CALLS,
    "leads": LEADS,
    "contact_log": CONTACT_LOG,
    "service_intervals": SERVICE_INTERVALS,
    "effort_facts": EFFORT_FACTS,
    "daily_targets": DAILY_TARGETS,
    "order_teams": ORDER_TEAMS,
}


class SchemaError(ValueError):
    """A declared column is missing or has another type."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    # Wall-clock timestamps may arrive with either timestamp flavour.
    if isinstance(declared, T.TimestampNTZType) and isinstance(actual, T.TimestampType):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _compatible(actual.elementType, declared.elementType)
    return False


def check_schema(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Fail early when a declared column (or only the listed ones) is missing or mistyped."""
    declared = DECLARED[table]
    wanted = declared.fieldNames() if columns is None else columns
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in wanted:
        field = declared[name]
        if name not in actual:
            problems.append(f"missing column {table}.{name}")
        elif not _compatible(actual[name], field.dataType):
            problems.append(f"{table}.{name} is {actual[name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))
    return df
