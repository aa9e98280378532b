"""Sales funnels: messenger contacts, telesales revenue by organisation, the lead pool and calls.

Each funnel step is a semi-join from the previous step's (period, user) set,
so steps are nested by construction. Per-user facts (first add time, lead
creation, paid orders) meet on the trimmed user id; the fixed organisation
tree is attached with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import Window
from cohortica.functions.dates import day_in_window, day_int_to_date, ts_in_window
from cohortica.functions.ids import clean_id
from cohortica.functions.ratios import div_or_null, money_sum
from cohortica.operators.joins import attach_one_row
from cohortica.operators.trees import ancestors
from cohortica.plans.growth import user_months
from cohortica.sources.tables import Tables

# The messenger's placeholder for a contact whose user is unknown.
PLACEHOLDER_USER = "000000000000000000000001"
SALES_MESSENGER_SOURCE = 1

CONTACT_WINDOW = Window("2026-07-01", "2026-07-31")
ORG_WINDOW = Window("2026-07-01", "2026-08-31")
LEAD_WINDOW = Window("2026-07-01", "2026-07-31")
CALL_WINDOW = Window("2026-07-01", "2026-07-31")

ORG_LEVELS = [("workplace", "workplace_id"), ("department", "department_id"), ("regiment", "regiment_id"),
              ("heads", "heads_id"), ("team", "team_id")]


def valid_adds(log: DataFrame) -> DataFrame:
    """'Add' events of the sales messenger with a well-formed user id, as ``uid``; exact repeats are left in."""
    df = log.where((F.col("change_type") == "add") & (F.col("source") == SALES_MESSENGER_SOURCE))
    df = df.select(clean_id("user_id").alias("uid"), "external_user_id", "worker_id", "channel_id", "created_at")
    return df.where((F.length("uid") == 24) & (F.col("uid") != PLACEHOLDER_USER))


def paid_crm(crm: DataFrame) -> DataFrame:
    """Paid orders of real users: (uid, order_id, pay_time, amount)."""
    return crm.where((F.col("status") == "paid") & ~F.col("is_test")).select(
        clean_id("user_id").alias("uid"), "order_id", "pay_time", "amount"
    ).where(F.col("uid").isNotNull())


def _lead_times(leads: DataFrame) -> DataFrame:
    return leads.select(clean_id("user_id").alias("uid"), F.col("created_at").alias("lead_at")).where(
        F.col("uid").isNotNull()
    )


def claimed_adds(first_adds: DataFrame, leads: DataFrame, key: str, period: Column) -> DataFrame:
    """First adds per (key, uid) that a lead of the user follows in the same period.

    ``period`` names the period of a lead. Only the latest lead of a user and period is needed to tell.
    """
    last = _lead_times(leads).groupBy("uid", period.alias(key)).agg(F.max("lead_at").alias("last_lead"))
    return first_adds.join(last, [key, "uid"]).where("last_lead > first_add").select(key, "uid", "first_add")


def contact_funnel_daily(activity: DataFrame, log: DataFrame, leads: DataFrame, crm: DataFrame,
                         window: Window = CONTACT_WINDOW) -> DataFrame:
    """Per day: active users, messenger adds, adds pulled into a lead before midnight, and later payers."""
    active = (
        activity.where(day_in_window("day", window))
        .select(day_int_to_date("day").alias("day"), clean_id("user_id").alias("uid"))
        .where(F.col("uid").isNotNull()).distinct()
    )
    adds = valid_adds(log).where(ts_in_window("created_at", window))
    first = adds.groupBy(F.to_date("created_at").alias("day"), "uid").agg(F.min("created_at").alias("first_add"))
    claimed = claimed_adds(first, leads, "day", F.to_date("lead_at"))
    paid = claimed.join(paid_crm(crm), "uid").where(F.col("pay_time") > F.col("first_add"))
    a = active.groupBy("day").agg(F.count("*").alias("active_users"))
    added = first.join(active.withColumn("_active", F.lit(True)), ["day", "uid"], "left").groupBy("day").agg(
        F.count("*").alias("added_users"), F.count("_active").alias("added_active")
    )
    c = claimed.groupBy("day").agg(F.count("*").alias("claimed_users"))
    p = paid.groupBy("day").agg(F.count_distinct("uid").alias("paid_users"), money_sum("amount").alias("paid_amount"))
    cal = active.sparkSession.range(window.days).select(
        F.date_add(F.lit(window.start), F.col("id").cast("int")).alias("day")
    )
    out = cal.join(a, "day", "left").join(added, "day", "left").join(c, "day", "left").join(p, "day", "left")
    counts = ["active_users", "added_users", "added_active", "claimed_users", "paid_users"]
    return out.select(
        "day", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in counts],
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
    ).orderBy("day")


def contact_funnel_monthly(activity: DataFrame, log: DataFrame, leads: DataFrame, crm: DataFrame) -> DataFrame:
    """Per month and first-day grade and layer: active, added, claimed and same-month paid users and amount."""
    um = user_months(activity).select("uid", "month", "grade_name", "pay_status")
    adds = valid_adds(log)
    first = adds.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "uid").agg(
        F.min("created_at").alias("first_add")
    )
    next_month = F.add_months("month", 1).cast("timestamp_ntz")
    claimed = claimed_adds(first, leads, "month", F.trunc(F.to_date("lead_at"), "month"))
    paid_orders = claimed.join(paid_crm(crm), "uid").where(
        (F.col("pay_time") > F.col("first_add")) & (F.col("pay_time") < next_month)
    )
    paid = paid_orders.groupBy("month", "uid").agg(money_sum("amount").alias("_amt"))
    cells = (
        um.join(first.select("month", "uid", F.lit(True).alias("_added")), ["month", "uid"], "left")
        .join(claimed.select("month", "uid", F.lit(True).alias("_claimed")), ["month", "uid"], "left")
        .join(paid, ["month", "uid"], "left")
    )
    return cells.groupBy("month", "grade_name", "pay_status").agg(
        F.count("*").cast("bigint").alias("active_users"),
        F.count("_added").cast("bigint").alias("added_users"),
        F.count("_claimed").cast("bigint").alias("claimed_users"),
        F.count("_amt").cast("bigint").alias("paid_users"),
        F.coalesce(money_sum("_amt"), F.lit(0.0)).alias("paid_amount"),
    )


def sales_team_orders(crm: DataFrame, window: Window) -> DataFrame:
    """Orders paid in the window that count for the sales teams: real ones, with a salesperson on the payroll."""
    return crm.where(
        (F.col("status") == "paid") & ~F.col("is_test") & (F.col("in_salary") == 1)
        & F.col("worker_id").isNotNull() & (F.col("worker_id") != 0) & ts_in_window("pay_time", window)
    )


def org_revenue(crm: DataFrame, org: DataFrame, window: Window = ORG_WINDOW) -> DataFrame:
    """Telesales paid amount, orders and buyers per day, organisation unit names and salesperson."""
    df = sales_team_orders(crm, window)
    names = org.select("unit_id", F.trim("name").alias("name"))
    for level, col in ORG_LEVELS:
        df = df.join(names.withColumnRenamed("unit_id", col).withColumnRenamed("name", level), col, "left")
    keys = [F.to_date("pay_time").alias("day"), *[lvl for lvl, _ in ORG_LEVELS], "worker_id"]
    return df.groupBy(*keys).agg(
        money_sum("amount").alias("amount"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(clean_id("user_id")).alias("buyers"),
    )


def org_tree_revenue(crm: DataFrame, org: DataFrame, window: Window = ORG_WINDOW) -> DataFrame:
    """Each organisation unit's own telesales revenue, and that of its area: itself and all units below it.

    Orders are reduced to one row per unit, and buyers to one per unit and user, before they are counted for the units
    above. Units of a loop (``in_loop``) lie in each other's areas.
    """
    above = ancestors(org, "unit_id", "parent_id")
    area = above.where("node != ancestor").select("node", "ancestor").union(org.select("unit_id", "unit_id"))
    orders = sales_team_orders(crm, window)
    own = orders.groupBy(F.col("team_id").alias("node")).agg(
        money_sum("amount").alias("amount"), F.count_distinct("order_id").alias("orders"))
    users = orders.select(F.col("team_id").alias("node"), clean_id("user_id").alias("uid")).where(
        "uid IS NOT NULL").distinct()

    sums = area.join(own, "node", "left").groupBy(F.col("ancestor").alias("unit_id")).agg(
        (F.count("*") - 1).alias("units_below"), money_sum("amount").alias("revenue"), F.sum("orders").alias("orders"),
        money_sum(F.when(F.col("node") == F.col("ancestor"), F.col("amount"))).alias("own_revenue"))
    buyers = area.join(users, "node").groupBy(F.col("ancestor").alias("unit_id")).agg(
        F.count_distinct("uid").alias("buyers"))
    loops = above.where("node = ancestor").select(F.col("node").alias("unit_id"), F.lit(True).alias("in_loop"))
    units = org.select("unit_id", "level", F.trim("name").alias("name"))
    return units.join(sums, "unit_id").join(buyers, "unit_id", "left").join(loops, "unit_id", "left").select(
        "unit_id", "level", "name", "units_below", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("own_revenue", "revenue")),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "buyers")),
        F.coalesce("in_loop", F.lit(False)).alias("in_loop"))


def lead_funnel_monthly(leads: DataFrame) -> DataFrame:
    """Monthly pooled users, claims by kind and claim rate, plus pooled users per rejection reason."""
    df = leads.select(
        F.trunc(F.to_date("created_at"), "month").alias("month"), clean_id("user_id").alias("uid"),
        "worker_id", "claim_type", "reject_reason",
    )
    per_user = df.groupBy("month", "uid").agg(
        F.max(F.col("worker_id").isNotNull()).alias("_claimed"),
        *[F.max(F.col("claim_type") == k).alias(f"_{k}") for k in ("self_claim", "assigned", "pool_draw")],
    )
    known = F.col("uid").isNotNull()

    def users(flag=None):
        cond = known if flag is None else known & F.coalesce(F.col(flag), F.lit(False))
        return F.count(F.when(cond, 1)).cast("bigint")

    main = per_user.groupBy("month").agg(
        users().alias("pooled_users"), users("_claimed").alias("claimed_users"),
        users("_self_claim").alias("self_claimed"), users("_assigned").alias("assigned"),
        users("_pool_draw").alias("pool_drawn"),
    ).select(
        "month", F.lit(None).cast("string").alias("reject_reason"), "pooled_users", "claimed_users",
        "self_claimed", "assigned", "pool_drawn", div_or_null("claimed_users", "pooled_users").alias("claim_rate"),
    )
    reasons = df.where(F.col("reject_reason").isNotNull()).groupBy("month", "reject_reason").agg(
        F.count_distinct("uid").cast("bigint").alias("pooled_users")
    )
    empty = [F.lit(None).cast("bigint").alias(c) for c in ("claimed_users", "self_claimed", "assigned", "pool_drawn")]
    reasons = reasons.select("month", "reject_reason", "pooled_users", *empty,
                             F.lit(None).cast("double").alias("claim_rate"))
    return main.unionByName(reasons)


def lead_coverage(activity: DataFrame, leads: DataFrame, window: Window = LEAD_WINDOW) -> DataFrame:
    """Active users in the window, those covered by an overlapping claimed lead, and assignments per user."""
    active = (
        activity.where(day_in_window("day", window)).select(clean_id("user_id").alias("uid"))
        .where(F.col("uid").isNotNull()).distinct()
    )
    overlapping = leads.where(
        (F.col("created_at") < F.lit(window.end_exclusive))
        & (F.col("expires_at").isNull() | (F.col("expires_at") >= F.lit(window.start_ts)))
        & F.col("worker_id").isNotNull()
    ).select(clean_id("user_id").alias("uid"), "lead_id").where(F.col("uid").isNotNull())
    per_user = overlapping.groupBy("uid").agg(F.count_distinct("lead_id").alias("_n"))
    joined = active.join(per_user, "uid", "left")
    out = joined.agg(
        F.count("*").cast("bigint").alias("active_users"),
        F.count("_n").cast("bigint").alias("covered_users"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("assignments"),
    )
    return out.select(
        "active_users", "covered_users", "assignments",
        div_or_null("covered_users", "active_users").alias("coverage"),
        div_or_null("assignments", "covered_users").alias("per_user"),
    )


def call_performance(calls: DataFrame, crm: DataFrame, window: Window = CALL_WINDOW) -> DataFrame:
    """Dialled, connected and validly connected users and calls, talk time, and revenue of dialled users."""
    df = (
        calls.where(ts_in_window("call_created_at", window)).dropDuplicates(["action_id"])
        .select(clean_id("user_id").alias("uid"), "is_connect", "is_valid_connect", "call_seconds")
        .where(F.col("uid").isNotNull())
    )
    per_user = df.groupBy("uid").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("is_connect") == 1).alias("connected_calls"),
        F.count_if(F.col("is_valid_connect") == 1).alias("valid_calls"),
        F.sum("call_seconds").alias("secs"),
    )
    revenue = (
        paid_crm(crm).where(ts_in_window("pay_time", window))
        .join(per_user.select("uid"), "uid", "left_semi")
        .agg(money_sum("amount").alias("revenue"))
    )
    never = F.col("connected_calls") == 0
    totals = per_user.agg(
        F.count("*").cast("bigint").alias("dialled_users"),
        F.sum("calls").cast("bigint").alias("calls"),
        F.count_if(F.col("connected_calls") > 0).cast("bigint").alias("connected_users"),
        F.sum("connected_calls").cast("bigint").alias("connected_calls"),
        F.count_if(F.col("valid_calls") > 0).cast("bigint").alias("valid_users"),
        F.sum("valid_calls").cast("bigint").alias("valid_calls"),
        (F.sum("secs") / F.lit(60.0)).alias("talk_minutes"),
        F.count_if(never).cast("bigint").alias("never_connected_users"),
        F.sum(F.when(never, F.col("calls")).otherwise(0)).cast("bigint").alias("never_connected_calls"),
    )
    out = attach_one_row(totals, revenue)
    return out.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("dialled_users", "calls", "connected_users", "connected_calls", "valid_users", "valid_calls")],
        F.coalesce("talk_minutes", F.lit(0.0)).alias("talk_minutes"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("never_connected_users", "never_connected_calls")],
        div_or_null("connected_calls", "calls").alias("connect_rate_calls"),
        div_or_null("connected_users", "dialled_users").alias("connect_rate_users"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def contact_funnel_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contact_funnel_daily(t.activity_day, t.contact_log, t.leads, t.crm_orders)


def contact_funnel_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contact_funnel_monthly(t.activity_day, t.contact_log, t.leads, t.crm_orders)


def org_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return org_revenue(t.crm_orders, t.org_units)


def org_tree_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return org_tree_revenue(t.crm_orders, t.org_units)


def lead_funnel_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_funnel_monthly(Tables(spark, root).leads)


def lead_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lead_coverage(t.activity_day, t.leads)


def call_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return call_performance(t.calls, t.crm_orders)


# Reference SQL (DuckDB) for the funnel jobs.
_ADDS = """
adds AS (SELECT DISTINCT trim(user_id) AS uid, created_at FROM (SELECT DISTINCT * FROM contact_log)
         WHERE change_type = 'add' AND source = 1 AND length(trim(user_id)) = 24
           AND trim(user_id) <> '000000000000000000000001'),
ld AS (SELECT nullif(trim(user_id), '') AS uid, created_at AS lead_at FROM leads),
pc AS (SELECT nullif(trim(user_id), '') AS uid, order_id, pay_time, amount FROM crm_orders
       WHERE status = 'paid' AND NOT is_test)"""

CONTACT_FUNNEL_DAILY_SQL = "WITH " + _ADDS.strip() + """,
act AS (SELECT DISTINCT strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS day, nullif(trim(user_id), '') AS uid
        FROM activity_day WHERE day BETWEEN 20260701 AND 20260731 AND nullif(trim(user_id), '') IS NOT NULL),
fa AS (SELECT CAST(created_at AS DATE) AS day, uid, min(created_at) AS first_add FROM adds
       WHERE created_at >= TIMESTAMP '2026-07-01' AND created_at < TIMESTAMP '2026-08-01' GROUP BY 1, 2),
cl AS (SELECT DISTINCT fa.* FROM fa JOIN ld ON ld.uid = fa.uid
       WHERE ld.lead_at > fa.first_add AND ld.lead_at < CAST(fa.day + 1 AS TIMESTAMP)),
pd AS (SELECT cl.day, cl.uid, pc.order_id, pc.amount FROM cl JOIN pc ON pc.uid = cl.uid AND pc.pay_time > cl.first_add),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-01', DATE '2026-08-01', INTERVAL 1 DAY) t(d))
SELECT cal.day,
  (SELECT count(*) FROM act WHERE act.day = cal.day),
  (SELECT count(*) FROM fa WHERE fa.day = cal.day),
  (SELECT count(*) FROM fa JOIN act USING (day, uid) WHERE fa.day = cal.day),
  (SELECT count(*) FROM cl WHERE cl.day = cal.day),
  (SELECT count(DISTINCT uid) FROM pd WHERE pd.day = cal.day),
  coalesce((SELECT CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) FROM pd WHERE pd.day = cal.day), 0)
FROM cal ORDER BY cal.day
"""

CONTACT_FUNNEL_MONTHLY_SQL = "WITH " + _ADDS.strip() + """,
a AS (SELECT DISTINCT * FROM activity_day),
r AS (SELECT *, trim(user_id) AS uid,
             CAST(date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS DATE) AS month
      FROM a WHERE trim(user_id) <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid, month ORDER BY day, channel_attr NULLS LAST,
                                        grade_name NULLS LAST, pay_status_month NULLS LAST) AS rn FROM r),
um AS (SELECT uid, month, grade_name, pay_status_month AS pay_status FROM ranked WHERE rn = 1),
fa AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, uid, min(created_at) AS first_add
       FROM adds GROUP BY 1, 2),
cl AS (SELECT DISTINCT fa.* FROM fa JOIN ld ON ld.uid = fa.uid
       WHERE ld.lead_at > fa.first_add AND ld.lead_at < CAST(fa.month + INTERVAL 1 MONTH AS TIMESTAMP)),
pd AS (SELECT cl.month, cl.uid, sum(CAST(pc.amount AS DECIMAL(18,2))) AS amt FROM cl JOIN pc ON pc.uid = cl.uid
       AND pc.pay_time > cl.first_add AND pc.pay_time < CAST(cl.month + INTERVAL 1 MONTH AS TIMESTAMP)
       GROUP BY 1, 2)
SELECT um.month, grade_name, pay_status, count(*), count(fa.uid), count(cl.uid), count(pd.uid),
       coalesce(CAST(sum(pd.amt) AS DOUBLE), 0)
FROM um LEFT JOIN fa USING (month, uid) LEFT JOIN cl USING (month, uid) LEFT JOIN pd USING (month, uid)
GROUP BY 1, 2, 3
"""

ORG_REVENUE_SQL = """
WITH o AS (SELECT unit_id, trim(name) AS name FROM org_units)
SELECT CAST(c.pay_time AS DATE) AS day, w.name, d.name, r.name, h.name, t.name, c.worker_id,
       CAST(sum(CAST(c.amount AS DECIMAL(18,2))) AS DOUBLE), count(DISTINCT c.order_id),
       count(DISTINCT nullif(trim(c.user_id), ''))
FROM crm_orders c
LEFT JOIN o w ON w.unit_id = c.workplace_id LEFT JOIN o d ON d.unit_id = c.department_id
LEFT JOIN o r ON r.unit_id = c.regiment_id LEFT JOIN o h ON h.unit_id = c.heads_id
LEFT JOIN o t ON t.unit_id = c.team_id
WHERE c.status = 'paid' AND NOT c.is_test AND c.in_salary = 1 AND c.worker_id IS NOT NULL AND c.worker_id <> 0
  AND c.pay_time >= TIMESTAMP '2026-07-01' AND c.pay_time < TIMESTAMP '2026-09-01'
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

ORG_TREE_REVENUE_SQL = """
WITH RECURSIVE above AS (
  SELECT u.unit_id AS node, p.unit_id AS ancestor FROM org_units u JOIN org_units p ON p.unit_id = u.parent_id
  UNION
  SELECT a.node, p.unit_id FROM above a JOIN org_units u ON u.unit_id = a.ancestor JOIN org_units p ON p.unit_id = u.parent_id),
area AS (SELECT node, ancestor FROM above WHERE node <> ancestor UNION ALL SELECT unit_id, unit_id FROM org_units),
o AS (
  SELECT team_id, order_id, nullif(trim(user_id), '') AS uid, CAST(amount AS DECIMAL(18,2)) AS amount FROM crm_orders
  WHERE status = 'paid' AND NOT is_test AND in_salary = 1 AND worker_id <> 0
    AND pay_time >= TIMESTAMP '2026-07-01' AND pay_time < TIMESTAMP '2026-09-01')
SELECT u.unit_id, u.level, trim(u.name), count(DISTINCT a.node) - 1,
       CAST(coalesce(sum(amount) FILTER (WHERE a.node = u.unit_id), 0) AS DOUBLE),
       CAST(coalesce(sum(amount), 0) AS DOUBLE), count(DISTINCT order_id), count(DISTINCT uid),
       u.unit_id IN (SELECT node FROM above WHERE node = ancestor)
FROM org_units u JOIN area a ON a.ancestor = u.unit_id LEFT JOIN o ON o.team_id = a.node
GROUP BY u.unit_id, u.level, u.name
"""

LEAD_FUNNEL_MONTHLY_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, nullif(trim(user_id), '') AS uid, *
           FROM leads),
m AS (SELECT month, count(DISTINCT uid) AS pooled, count(DISTINCT CASE WHEN worker_id IS NOT NULL THEN uid END) AS claimed,
             count(DISTINCT CASE WHEN claim_type = 'self_claim' THEN uid END) AS s,
             count(DISTINCT CASE WHEN claim_type = 'assigned' THEN uid END) AS a,
             count(DISTINCT CASE WHEN claim_type = 'pool_draw' THEN uid END) AS p
      FROM l GROUP BY month)
SELECT month, NULL AS reject_reason, pooled, claimed, s, a, p, CASE WHEN pooled > 0 THEN claimed / pooled END FROM m
UNION ALL
SELECT month, reject_reason, count(DISTINCT uid), NULL, NULL, NULL, NULL, NULL FROM l
WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

LEAD_COVERAGE_SQL = """
WITH act AS (SELECT DISTINCT nullif(trim(user_id), '') AS uid FROM activity_day
             WHERE day BETWEEN 20260701 AND 20260731 AND nullif(trim(user_id), '') IS NOT NULL),
ov AS (SELECT nullif(trim(user_id), '') AS uid, lead_id FROM leads
       WHERE created_at <= TIMESTAMP '2026-07-31 23:59:59.999999'
         AND (expires_at IS NULL OR expires_at >= TIMESTAMP '2026-07-01') AND worker_id IS NOT NULL),
c AS (SELECT count(*) AS active_users,
             (SELECT count(DISTINCT uid) FROM ov WHERE uid IN (SELECT uid FROM act)) AS covered,
             (SELECT count(DISTINCT lead_id) FROM ov WHERE uid IN (SELECT uid FROM act)) AS assignments
      FROM act)
SELECT active_users, covered, assignments, CASE WHEN active_users > 0 THEN covered / active_users END,
       CASE WHEN covered > 0 THEN assignments / covered END FROM c
"""

CALL_PERFORMANCE_SQL = """
WITH c AS (SELECT nullif(trim(user_id), '') AS uid, * FROM (SELECT DISTINCT * FROM calls)
           WHERE call_created_at >= TIMESTAMP '2026-07-01' AND call_created_at < TIMESTAMP '2026-08-01'),
u AS (SELECT uid, count(*) AS calls, count(*) FILTER (WHERE is_connect = 1) AS cc,
             count(*) FILTER (WHERE is_valid_connect = 1) AS vc, sum(call_seconds) AS secs
      FROM c WHERE uid IS NOT NULL GROUP BY uid),
t AS (SELECT count(*) AS du, sum(calls) AS calls, count(*) FILTER (WHERE cc > 0) AS cu, sum(cc) AS cc,
             count(*) FILTER (WHERE vc > 0) AS vu, sum(vc) AS vc, sum(secs) / 60.0 AS mins,
             count(*) FILTER (WHERE cc = 0) AS nu, coalesce(sum(calls) FILTER (WHERE cc = 0), 0) AS nc FROM u),
rv AS (SELECT coalesce(CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS revenue FROM crm_orders
       WHERE status = 'paid' AND NOT is_test AND pay_time >= TIMESTAMP '2026-07-01' AND pay_time < TIMESTAMP '2026-08-01'
         AND nullif(trim(user_id), '') IN (SELECT uid FROM u))
SELECT du, calls, cu, cc, vu, vc, mins, nu, nc, CASE WHEN calls > 0 THEN cc / calls END,
       CASE WHEN du > 0 THEN cu / du END, revenue FROM t, rv
"""
