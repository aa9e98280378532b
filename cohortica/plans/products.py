"""Product and strategy analyses: categories, active-pool purchases, pre-sales, repurchase and add-ons.

Each analysis reduces lines to the grain it counts (user, order or line)
before joining populations, so a user or order is never counted twice
because it carries several labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, Window
from cohortica.functions.dates import day_in_window, ts_in_window
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import is_bundle, layer_of, stage_of
from cohortica.functions.ratios import div_or_null
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.operators.grids import literal_grid
from cohortica.plans.growth import month_window
from cohortica.operators.joins import attach_one_row
from cohortica.sources.tables import Tables

DEC = "decimal(18,2)"
CAMPAIGN = SUMMER_2026.current
LINE_COLS = ["line_id", "order_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price",
             "is_test_user", "category_l1", "category_l2", "category_l3", "strategy_type", "status",
             "received_amount"]


def window_lines(lines: DataFrame, window: Window) -> DataFrame:
    """Valid business lines paid inside a window, one row per line."""
    df = lines.select(*LINE_COLS).where(ts_in_window("paid_time", window))
    return distinct_lines(valid_lines(df))


def active_users(activity: DataFrame, window: Window) -> DataFrame:
    return (
        activity.where(day_in_window("day", window)).select(clean_id("user_id").alias("uid"))
        .where(F.col("uid").isNotNull()).distinct()
    )


def _money(col="line_amount"):
    return F.sum(F.col(col).cast(DEC)).cast("double")


def category_revenue(lines: DataFrame, window: Window) -> DataFrame:
    """Orders, buyers and revenue by two category levels, largest revenue first."""
    v = window_lines(lines, window)
    return (
        v.groupBy("category_l1", "category_l2")
        .agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("uid").alias("buyers"),
             _money().alias("revenue"))
        .orderBy(F.desc("revenue"), "category_l1", "category_l2")
    )


def category_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue(Tables(spark, root).order_lines, CAMPAIGN)


def active_pool_products(activity: DataFrame, lines: DataFrame, window: Window) -> DataFrame:
    """Conversion, AOV and ARPU per category among the window's active users (their orders only)."""
    pool = active_users(activity, window)
    v = window_lines(lines, window).join(pool, "uid", "left_semi")
    n = pool.agg(F.count("*").alias("active_users"))
    g = v.groupBy("category_l1").agg(F.count_distinct("uid").alias("buyers"), _money().alias("revenue"))
    return g.transform(attach_one_row, n).select(
        "category_l1", "active_users", "buyers", "revenue",
        div_or_null("buyers", "active_users").alias("conversion"), div_or_null("revenue", "buyers").alias("aov"),
        div_or_null("revenue", "active_users").alias("arpu"))


def active_pool_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return active_pool_products(t.activity_day, t.order_lines, CAMPAIGN)


def latest_labels(activity: DataFrame, window: Window) -> DataFrame:
    """Stage and layer of each active user from their latest row (day, grade, pay status descending, nulls last)."""
    rows = activity.where(day_in_window("day", window)).withColumn("uid", clean_id("user_id")).where(
        F.col("uid").isNotNull())
    order = F.struct("day", F.col("grade_name").isNotNull(), "grade_name", F.col("pay_status_day").isNotNull(),
                     "pay_status_day")
    return rows.groupBy("uid").agg(F.max_by(F.struct("grade_name", "pay_status_day"), order).alias("r")).select(
        "uid", stage_of("r.grade_name").alias("stage"), layer_of("r.pay_status_day").alias("layer"))


def segment_bundle_matrix(activity: DataFrame, lines: DataFrame, window: Window) -> DataFrame:
    """Bundle conversion, AOV and ARPU by stage x layer; each user has one label pair and each line counts once."""
    users = latest_labels(activity, window)
    per_user = (
        window_lines(lines, window).where(is_bundle()).join(users.select("uid"), "uid", "left_semi")
        .groupBy("uid").agg(F.sum(F.col("line_amount").cast(DEC)).alias("rev"))
    )
    g = users.join(per_user, "uid", "left").groupBy("stage", "layer").agg(
        F.count("*").alias("active_users"), F.count("rev").alias("buyers"),
        F.coalesce(F.sum("rev"), F.lit(0).cast(DEC)).cast("double").alias("revenue"))
    return g.select(
        "stage", "layer", "active_users", "buyers", "revenue",
        div_or_null("buyers", "active_users").alias("conversion"), div_or_null("revenue", "buyers").alias("aov"),
        div_or_null("revenue", "active_users").alias("arpu"))


def segment_bundle_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return segment_bundle_matrix(t.activity_day, t.order_lines, CAMPAIGN)


PRESALE_WINDOWS = {
    "deposit": Window("2026-05-01", "2026-06-30"),
    "reservoir": Window("2026-04-01", "2026-06-30"),
    "trial_device": Window("2026-06-01", "2026-06-30"),
}


def presale_totals(lines: DataFrame, windows: dict[str, Window] = PRESALE_WINDOWS) -> DataFrame:
    """Orders, users, amount and received amount of each pre-sale kind inside its own window."""
    spark = lines.sparkSession
    pred = None
    for kind, w in windows.items():
        p = (F.col("strategy_type") == kind) & ts_in_window("paid_time", w)
        pred = p if pred is None else pred | p
    df = distinct_lines(
        lines.select("line_id", "order_id", "user_id", "status", "is_test_user", "strategy_type", "paid_time",
                     "line_amount", "received_amount").where(pred)
    ).withColumn("uid", clean_id("user_id")).where(
        F.col("uid").isNotNull() & (F.col("is_test_user") == 0) & F.col("status").isin("paid", "refunded"))
    g = df.groupBy(F.col("strategy_type").alias("kind")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("uid").alias("users"),
        _money().alias("amount"), _money("received_amount").alias("received"))
    grid = literal_grid(spark, kind=list(windows))
    return grid.join(g, "kind", "left").fillna(0, subset=["orders", "users"]).fillna(0.0, subset=["amount", "received"])


def presale_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return presale_totals(Tables(spark, root).order_lines)


def repurchase_rate(lines: DataFrame, base: Window, following: Window) -> DataFrame:
    """Share of base-window bundle or retail buyers who later buy a bundle, or only something else."""
    spark = lines.sparkSession
    b = window_lines(lines, base).groupBy("uid").agg(
        F.max(is_bundle().cast("int")).alias("has_bundle"),
        F.max((F.col("category_l1") == "retail").cast("int")).alias("has_retail"))
    b = b.select("uid", F.when(F.col("has_bundle") == 1, "bundle").when(F.col("has_retail") == 1, "retail")
                 .alias("base_class")).where(F.col("base_class").isNotNull())
    n = window_lines(lines, following).join(b.select("uid"), "uid", "left_semi").groupBy("uid").agg(
        F.max(is_bundle().cast("int")).alias("nb"), F.max((~is_bundle()).cast("int")).alias("no"))
    j = b.join(n, "uid", "left")
    g = j.groupBy("base_class").agg(
        F.count("*").alias("base_users"), F.count_if(F.col("nb") == 1).alias("bundle_repurchasers"),
        F.count_if((F.col("no") == 1) & (F.col("nb") == 0)).alias("other_repurchasers"))
    grid = literal_grid(spark, base_class=["bundle", "retail"])
    out = grid.join(g, "base_class", "left").fillna(0, subset=["base_users", "bundle_repurchasers",
                                                                  "other_repurchasers"])
    return out.select("base_class", "base_users", "bundle_repurchasers", "other_repurchasers",
                      div_or_null("bundle_repurchasers", "base_users").alias("bundle_rate"),
                      div_or_null("other_repurchasers", "base_users").alias("other_rate"))


def repurchase_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repurchase_rate(Tables(spark, root).order_lines, Window("2026-01-01", "2026-03-31"),
                           Window("2026-04-01", "2026-08-31"))


def addon_attach(lines: DataFrame, window: Window) -> DataFrame:
    """Device add-ons bought with or after a main bundle order: rates and AOV with and without."""
    v = window_lines(lines, window)
    orders = v.groupBy("uid", "order_id").agg(
        F.max(is_bundle().cast("int")).alias("is_main"),
        F.max((F.col("category_l1") == "device").cast("int")).alias("has_device"),
        F.min("paid_time").alias("order_time"),
        F.sum(F.col("line_amount").cast(DEC)).alias("order_rev"))
    main = orders.where(F.col("is_main") == 1)
    devices = v.where(F.col("category_l1") == "device").select("uid", "line_id", "paid_time", "line_amount")
    later = (
        main.select("uid", "order_id", "order_time")
        .join(devices.groupBy("uid").agg(F.max("paid_time").alias("last_device")), "uid")
        .where(F.col("last_device") > F.col("order_time")).select("uid", "order_id")
        .withColumn("later", F.lit(1))
    )
    m = main.join(later, ["uid", "order_id"], "left").withColumn(
        "attached", (F.col("has_device") == 1) | F.col("later").isNotNull())
    users = m.groupBy("uid").agg(F.max(F.col("attached").cast("int")).alias("att"),
                                 F.sum("order_rev").alias("main_rev"))
    first_main = main.groupBy("uid").agg(F.min("order_time").alias("first_time"))
    extra = devices.join(first_main, "uid").where(F.col("paid_time") > F.col("first_time"))
    attached_orders = m.where("attached")
    with_lines = (
        v.join(attached_orders.select("order_id"), "order_id", "left_semi").select("uid", "line_id", "line_amount")
        .unionByName(extra.join(users.where(F.col("att") == 1).select("uid"), "uid", "left_semi")
                     .select("uid", "line_id", "line_amount"))
        .dropDuplicates(["line_id"])
    )
    rev_with = with_lines.agg(F.sum(F.col("line_amount").cast(DEC)).cast("double").alias("rev_with"))
    o = m.agg(F.count("*").alias("main_orders"), F.count_if("attached").alias("attached_orders"))
    u = users.agg(
        F.count("*").alias("main_users"), F.count_if(F.col("att") == 1).alias("attached_users"),
        F.sum(F.when(F.col("att") == 0, F.col("main_rev"))).cast("double").alias("rev_without"),
        F.count_if(F.col("att") == 0).alias("plain_users"))
    return o.transform(attach_one_row, u).transform(attach_one_row, rev_with).select(
        "main_orders", "attached_orders", div_or_null("attached_orders", "main_orders").alias("order_share"),
        "main_users", "attached_users", div_or_null("attached_users", "main_users").alias("user_rate"),
        div_or_null(F.coalesce("rev_with", F.lit(0.0)), "attached_users").alias("aov_with"),
        div_or_null(F.coalesce("rev_without", F.lit(0.0)), "plain_users").alias("aov_without"))


def addon_attach_job(spark: SparkSession, root: str) -> DataFrame:
    return addon_attach(Tables(spark, root).order_lines, CAMPAIGN)


def eligibility_conversion(activity: DataFrame, lines: DataFrame, month: dt.date) -> DataFrame:
    """Multi-child and upgrade conversion among users eligible for each offer in a month."""
    spark = lines.sparkSession
    w = month_window(month)
    eligible = (
        activity.where(day_in_window("day", w) & F.col("eligibility_month").isin("multi_child", "upgrade"))
        .select(clean_id("user_id").alias("uid"), F.col("eligibility_month").alias("offer"))
        .where(F.col("uid").isNotNull()).distinct()
    )
    v = window_lines(lines, w)
    conv = v.select(
        "uid", "line_id", "line_amount",
        F.explode(F.array_compact(F.array(
            F.when(F.col("category_l3").endswith("/multi"), F.lit("multi_child")),
            F.when(is_bundle(), F.lit("upgrade"))))).alias("offer"))
    hits = conv.join(eligible, ["uid", "offer"], "left_semi")
    c = hits.groupBy("offer").agg(F.count_distinct("uid").alias("converted_users"), _money().alias("revenue"))
    e = eligible.groupBy("offer").agg(F.count("*").alias("eligible_users"))
    grid = literal_grid(spark, offer=["multi_child", "upgrade"])
    out = grid.join(e, "offer", "left").join(c, "offer", "left").fillna(
        0, subset=["eligible_users", "converted_users"]).fillna(0.0, subset=["revenue"])
    return out.select("offer", "eligible_users", "converted_users",
                      div_or_null("converted_users", "eligible_users").alias("rate"), "revenue")


def eligibility_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return eligibility_conversion(t.activity_day, t.order_lines, dt.date(2026, 7, 1))


def prior_purchase_split(activity: DataFrame, lines: DataFrame, window: Window) -> DataFrame:
    """Renewal-layer users' campaign conversion with and without an earlier lead-in purchase."""
    spark = lines.sparkSession
    renewal = (
        activity.where(day_in_window("day", window) & F.col("pay_status_day").isin("renewal", "renewal_user"))
        .select(clean_id("user_id").alias("uid")).where(F.col("uid").isNotNull()).distinct()
    )
    prior = (
        lines.select("user_id", "strategy_type", "is_test_user", "paid_time")
        .where((F.col("strategy_type") == "reservoir") & (F.col("is_test_user") == 0)
               & (F.col("paid_time") < F.lit(window.start_ts)))
        .select(clean_id("user_id").alias("uid")).where(F.col("uid").isNotNull()).distinct()
        .withColumn("prior", F.lit(True))
    )
    buys = window_lines(lines, window).join(renewal, "uid", "left_semi").groupBy("uid").agg(
        F.sum(F.col("line_amount").cast(DEC)).alias("rev"))
    u = renewal.join(prior, "uid", "left").join(buys, "uid", "left").withColumn(
        "group_name", F.when(F.col("prior"), "with_prior").otherwise("without_prior"))
    g = u.groupBy("group_name").agg(F.count("*").alias("users"), F.count("rev").alias("buyers"),
                                    F.sum("rev").cast("double").alias("revenue"))
    grid = literal_grid(spark, group_name=["with_prior", "without_prior"])
    out = grid.join(g, "group_name", "left").fillna(0, subset=["users", "buyers"]).fillna(0.0, subset=["revenue"])
    return out.select("group_name", "users", "buyers", "revenue",
                      div_or_null("buyers", "users").alias("conversion"),
                      div_or_null("revenue", "buyers").alias("aov"))


def prior_purchase_split_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prior_purchase_split(t.activity_day, t.order_lines, CAMPAIGN)


# Reference SQL (DuckDB) for the packaged jobs -----------------------------------------------------

def _valid(lo: str, hi: str) -> str:
    return f"""
l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT *, trim(user_id) AS uid FROM l
  WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39 AND channel_attr IN ('app', 'telesales')
    AND paid_time >= TIMESTAMP '{lo}' AND paid_time < TIMESTAMP '{hi}'
)"""


# Reference SQL: summer 2026 revenue by category, largest first.
CATEGORY_REVENUE_SQL = "WITH " + _valid("2026-07-01", "2026-09-01").strip() + """
SELECT category_l1, category_l2, count(DISTINCT order_id) AS orders, count(DISTINCT uid) AS buyers,
       CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM v GROUP BY 1, 2 ORDER BY revenue DESC, category_l1, category_l2
"""

_ACTIVE = """,
act AS (SELECT DISTINCT trim(user_id) AS uid FROM activity_day
        WHERE trim(user_id) <> '' AND day BETWEEN 20260701 AND 20260831)"""

# Reference SQL: category conversion among summer 2026 active users.
ACTIVE_POOL_PRODUCTS_SQL = "WITH " + _valid("2026-07-01", "2026-09-01").strip() + _ACTIVE + """,
g AS (SELECT category_l1, count(DISTINCT uid) AS buyers, CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM v WHERE uid IN (SELECT uid FROM act) GROUP BY 1),
n AS (SELECT count(*) AS active_users FROM act)
SELECT category_l1, active_users, buyers, revenue, buyers / active_users AS conversion, revenue / buyers AS aov,
       revenue / active_users AS arpu
FROM g CROSS JOIN n
"""

# Reference SQL: bundle matrix by latest stage and layer.
SEGMENT_BUNDLE_MATRIX_SQL = "WITH " + _valid("2026-07-01", "2026-09-01").strip() + """,
r AS (
  SELECT trim(user_id) AS uid, grade_name, pay_status_day,
         row_number() OVER (PARTITION BY trim(user_id) ORDER BY day DESC, grade_name DESC NULLS LAST,
                            pay_status_day DESC NULLS LAST) AS rn
  FROM activity_day WHERE trim(user_id) <> '' AND day BETWEEN 20260701 AND 20260831
),
u AS (
  SELECT uid,
         CASE WHEN lower(trim(grade_name)) IN ('grade 1', 'grade 2', 'grade 3') THEN 'lower_primary'
              WHEN lower(trim(grade_name)) IN ('grade 4', 'grade 5', 'grade 6') THEN 'upper_primary'
              WHEN lower(trim(grade_name)) IN ('grade 7', 'grade 8', 'grade 9') THEN 'middle'
              WHEN lower(trim(grade_name)) IN ('grade 10', 'grade 11', 'grade 12') THEN 'high' ELSE 'unknown' END AS stage,
         CASE WHEN pay_status_day IN ('new', 'new_user') THEN 'new'
              WHEN pay_status_day IN ('old_unpaid', 'old_unpaid_user') THEN 'old_unpaid'
              WHEN pay_status_day IN ('renewal', 'renewal_user') THEN 'renewal'
              WHEN pay_status_day = 'high_value' THEN 'high_value' ELSE 'unmapped' END AS layer
  FROM r WHERE rn = 1
),
b AS (SELECT uid, sum(CAST(line_amount AS DECIMAL(18,2))) AS rev FROM v
      WHERE category_l1 IN ('bundle', 'family_pack') GROUP BY 1),
g AS (SELECT stage, layer, count(*) AS active_users, count(b.uid) AS buyers,
             CAST(coalesce(sum(b.rev), 0) AS DOUBLE) AS revenue FROM u LEFT JOIN b USING (uid) GROUP BY 1, 2)
SELECT stage, layer, active_users, buyers, revenue, buyers / active_users AS conversion,
       CASE WHEN buyers <> 0 THEN revenue / buyers END AS aov, revenue / active_users AS arpu
FROM g
"""

# Reference SQL: pre-sale totals, each kind in its own window.
PRESALE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
k AS (SELECT * FROM (VALUES ('deposit', TIMESTAMP '2026-05-01', TIMESTAMP '2026-07-01'),
                            ('reservoir', TIMESTAMP '2026-04-01', TIMESTAMP '2026-07-01'),
                            ('trial_device', TIMESTAMP '2026-06-01', TIMESTAMP '2026-07-01')) x(kind, lo, hi)),
s AS (
  SELECT k.kind, l.order_id, trim(l.user_id) AS uid, l.line_amount, l.received_amount
  FROM l JOIN k ON l.strategy_type = k.kind AND l.paid_time >= k.lo AND l.paid_time < k.hi
  WHERE l.status IN ('paid', 'refunded') AND l.is_test_user = 0 AND trim(l.user_id) <> ''
)
SELECT k.kind, count(DISTINCT s.order_id) AS orders, count(DISTINCT s.uid) AS users,
       CAST(coalesce(sum(CAST(s.line_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS amount,
       CAST(coalesce(sum(CAST(s.received_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS received
FROM k LEFT JOIN s USING (kind) GROUP BY k.kind
"""

# Reference SQL: repurchase of first-quarter 2026 buyers from April to August.
REPURCHASE_RATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT *, trim(user_id) AS uid FROM l WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39
        AND channel_attr IN ('app', 'telesales')),
b AS (
  SELECT uid, CASE WHEN bool_or(category_l1 IN ('bundle', 'family_pack')) THEN 'bundle'
                   WHEN bool_or(category_l1 = 'retail') THEN 'retail' END AS base_class
  FROM v WHERE paid_time >= TIMESTAMP '2026-01-01' AND paid_time < TIMESTAMP '2026-04-01' GROUP BY 1
),
n AS (
  SELECT uid, bool_or(category_l1 IN ('bundle', 'family_pack')) AS nb, bool_or(category_l1 NOT IN ('bundle', 'family_pack')) AS no
  FROM v WHERE paid_time >= TIMESTAMP '2026-04-01' AND paid_time < TIMESTAMP '2026-09-01' GROUP BY 1
),
g AS (
  SELECT base_class, count(*) AS base_users, count(*) FILTER (WHERE n.nb) AS bundle_repurchasers,
         count(*) FILTER (WHERE n.no AND NOT n.nb) AS other_repurchasers
  FROM b LEFT JOIN n USING (uid) WHERE base_class IS NOT NULL GROUP BY 1
),
c AS (SELECT * FROM (VALUES ('bundle'), ('retail')) x(base_class))
SELECT c.base_class, coalesce(base_users, 0) AS base_users, coalesce(bundle_repurchasers, 0) AS bundle_repurchasers,
       coalesce(other_repurchasers, 0) AS other_repurchasers,
       CASE WHEN coalesce(base_users, 0) <> 0 THEN bundle_repurchasers / base_users END AS bundle_rate,
       CASE WHEN coalesce(base_users, 0) <> 0 THEN other_repurchasers / base_users END AS other_rate
FROM c LEFT JOIN g USING (base_class)
"""

# Reference SQL: device attachment to summer 2026 bundle orders.
ADDON_ATTACH_SQL = "WITH " + _valid("2026-07-01", "2026-09-01").strip() + """,
o AS (
  SELECT uid, order_id, bool_or(category_l1 IN ('bundle', 'family_pack')) AS is_main,
         bool_or(category_l1 = 'device') AS has_device, min(paid_time) AS t,
         sum(CAST(line_amount AS DECIMAL(18,2))) AS rev
  FROM v GROUP BY 1, 2
),
d AS (SELECT uid, line_id, paid_time, line_amount FROM v WHERE category_l1 = 'device'),
m AS (
  SELECT o.*, has_device OR EXISTS (SELECT 1 FROM d WHERE d.uid = o.uid AND d.paid_time > o.t) AS attached
  FROM o WHERE is_main
),
u AS (SELECT uid, bool_or(attached) AS att, sum(rev) AS rev FROM m GROUP BY 1),
wl AS (
  SELECT line_id, line_amount FROM v WHERE order_id IN (SELECT order_id FROM m WHERE attached)
  UNION
  SELECT d.line_id, d.line_amount FROM d JOIN u ON u.uid = d.uid AND u.att
  WHERE d.paid_time > (SELECT min(t) FROM m WHERE m.uid = d.uid)
),
x AS (SELECT count(*) AS main_orders, count(*) FILTER (WHERE attached) AS attached_orders FROM m),
y AS (SELECT count(*) AS main_users, count(*) FILTER (WHERE att) AS attached_users,
             CAST(sum(rev) FILTER (WHERE NOT att) AS DOUBLE) AS rev_without,
             count(*) FILTER (WHERE NOT att) AS plain_users FROM u),
z AS (SELECT CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS rev_with FROM wl)
SELECT main_orders, attached_orders, CASE WHEN main_orders <> 0 THEN attached_orders / main_orders END AS order_share,
       main_users, attached_users, CASE WHEN main_users <> 0 THEN attached_users / main_users END AS user_rate,
       CASE WHEN attached_users <> 0 THEN coalesce(rev_with, 0) / attached_users END AS aov_with,
       CASE WHEN plain_users <> 0 THEN coalesce(rev_without, 0) / plain_users END AS aov_without
FROM x CROSS JOIN y CROSS JOIN z
"""

# Reference SQL: July 2026 offer conversion among eligible users.
ELIGIBILITY_CONVERSION_SQL = "WITH " + _valid("2026-07-01", "2026-08-01").strip() + """,
e AS (SELECT DISTINCT trim(user_id) AS uid, eligibility_month AS offer FROM activity_day
      WHERE trim(user_id) <> '' AND day BETWEEN 20260701 AND 20260731
        AND eligibility_month IN ('multi_child', 'upgrade')),
c AS (
  SELECT uid, line_id, line_amount, 'multi_child' AS offer FROM v WHERE category_l3 LIKE '%/multi'
  UNION ALL SELECT uid, line_id, line_amount, 'upgrade' FROM v WHERE category_l1 IN ('bundle', 'family_pack')
),
h AS (SELECT c.* FROM c JOIN e ON e.uid = c.uid AND e.offer = c.offer),
o AS (SELECT * FROM (VALUES ('multi_child'), ('upgrade')) x(offer))
SELECT o.offer, (SELECT count(*) FROM e WHERE e.offer = o.offer) AS eligible_users,
       (SELECT count(DISTINCT uid) FROM h WHERE h.offer = o.offer) AS converted_users,
       CASE WHEN (SELECT count(*) FROM e WHERE e.offer = o.offer) <> 0
            THEN (SELECT count(DISTINCT uid) FROM h WHERE h.offer = o.offer) / (SELECT count(*) FROM e WHERE e.offer = o.offer)
       END AS rate,
       coalesce((SELECT CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) FROM h WHERE h.offer = o.offer), 0)
         AS revenue
FROM o
"""

# Reference SQL: renewal users with and without an earlier lead-in purchase.
PRIOR_PURCHASE_SPLIT_SQL = "WITH " + _valid("2026-07-01", "2026-09-01").strip() + """,
r AS (SELECT DISTINCT trim(user_id) AS uid FROM activity_day
      WHERE trim(user_id) <> '' AND day BETWEEN 20260701 AND 20260831
        AND pay_status_day IN ('renewal', 'renewal_user')),
p AS (SELECT DISTINCT trim(user_id) AS uid FROM order_lines
      WHERE strategy_type = 'reservoir' AND is_test_user = 0 AND paid_time < TIMESTAMP '2026-07-01'),
b AS (SELECT uid, sum(CAST(line_amount AS DECIMAL(18,2))) AS rev FROM v GROUP BY 1),
u AS (SELECT CASE WHEN r.uid IN (SELECT uid FROM p WHERE uid IS NOT NULL) THEN 'with_prior' ELSE 'without_prior' END
             AS group_name, b.rev FROM r LEFT JOIN b USING (uid)),
g AS (SELECT group_name, count(*) AS users, count(rev) AS buyers, CAST(coalesce(sum(rev), 0) AS DOUBLE) AS revenue
      FROM u GROUP BY 1),
k AS (SELECT * FROM (VALUES ('with_prior'), ('without_prior')) x(group_name))
SELECT k.group_name, coalesce(users, 0) AS users, coalesce(buyers, 0) AS buyers, coalesce(revenue, 0) AS revenue,
       CASE WHEN coalesce(users, 0) <> 0 THEN buyers / users END AS conversion,
       CASE WHEN coalesce(buyers, 0) <> 0 THEN revenue / buyers END AS aov
FROM k LEFT JOIN g USING (group_name)
"""
