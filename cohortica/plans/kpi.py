"""Daily campaign KPIs: revenue, registrations, pre-sale curves, product shares and renewal.

Every series is aggregated to day (or month) grain first and then joined to a
dense calendar, so the windows that compute running totals see at most one
row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, Window
from cohortica.functions.dates import day_in_window, day_int_to_date, day_of, month_of, ts_in_window
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import is_bundle
from cohortica.functions.ratios import div_or_null, div_or_zero
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.operators.series import calendar, month_calendar, running
from cohortica.operators.joins import attach_one_row
from cohortica.sources.tables import Tables

CAMPAIGN = SUMMER_2026.current
DEPOSIT_WINDOW = Window("2026-05-01", "2026-06-30")
RESERVOIR_WINDOW = Window("2026-04-01", "2026-06-30")

DEC = "decimal(18,2)"


def _dsum(col: str):
    return F.sum(F.col(col).cast(DEC))


def app_daily(lines: DataFrame, window: Window) -> DataFrame:
    """App revenue and distinct orders per paid day: attribution 'app', no other filter."""
    df = lines.select("line_id", "order_id", "channel_attr", "paid_time", "line_amount").where(
        (F.col("channel_attr") == "app") & ts_in_window("paid_time", window)
    )
    return (
        distinct_lines(df).groupBy(day_of("paid_time").alias("day"))
        .agg(_dsum("line_amount").alias("app_revenue"), F.count_distinct("order_id").alias("app_orders"))
    )


def valid_crm(crm: DataFrame) -> DataFrame:
    """Telesales orders of real users with an assigned salesperson (any status or payroll flag)."""
    return crm.where(~F.col("is_test") & F.col("worker_id").isNotNull() & (F.col("worker_id") != 0))


def sales_daily(crm: DataFrame, window: Window) -> DataFrame:
    df = valid_crm(crm.select("order_id", "pay_time", "amount", "is_test", "worker_id")).where(
        ts_in_window("pay_time", window)
    )
    return df.groupBy(day_of("pay_time").alias("day")).agg(
        _dsum("amount").alias("sales_revenue"), F.count_distinct("order_id").alias("sales_orders")
    )


def daily_revenue(lines: DataFrame, crm: DataFrame, window: Window) -> DataFrame:
    """Dense daily app, sales and total revenue with the running total."""
    spark = lines.sparkSession
    cal = calendar(spark, window)
    out = cal.join(app_daily(lines, window), "day", "left").join(sales_daily(crm, window), "day", "left")
    zero = F.lit(0).cast(DEC)
    out = (
        out.withColumn("app_revenue", F.coalesce("app_revenue", zero))
        .withColumn("sales_revenue", F.coalesce("sales_revenue", zero))
        .withColumn("app_orders", F.coalesce("app_orders", F.lit(0)).cast("bigint"))
        .withColumn("sales_orders", F.coalesce("sales_orders", F.lit(0)).cast("bigint"))
        .withColumn("revenue", F.col("app_revenue") + F.col("sales_revenue"))
        .withColumn("cum_revenue", running("revenue", "day"))
    )
    return out.select(
        "day", F.col("app_revenue").cast("double"), "app_orders", F.col("sales_revenue").cast("double"),
        "sales_orders", F.col("revenue").cast("double"), F.col("cum_revenue").cast("double"),
    )


def daily_new_users(regs: DataFrame, window: Window) -> DataFrame:
    """Mobile registration rows per day and on the same date one year earlier, with the running total."""
    spark = regs.sparkSession
    last = Window(year_earlier(window.start), year_earlier(window.end))
    mobile = regs.select("day", "platform", "user_sk").where(
        F.col("platform").isin("android", "ios", "harmony") & (F.col("user_sk") > 0)
        & (day_in_window("day", window) | day_in_window("day", last))
    )
    counts = mobile.groupBy(day_int_to_date("day").alias("d")).agg(F.count("*").alias("n"))
    cal = calendar(spark, window).withColumn("ly", F.add_months("day", -12))
    now = counts.select(F.col("d").alias("day"), F.col("n").alias("new_users"))
    then = counts.select(F.col("d").alias("ly"), F.col("n").alias("last_year_new_users"))
    out = cal.join(now, "day", "left").join(then, "ly", "left").fillna(0, subset=["new_users", "last_year_new_users"])
    return out.select(
        "day", F.col("new_users").cast("bigint"), F.col("last_year_new_users").cast("bigint"),
        running("new_users", "day").cast("bigint").alias("cum_new_users"),
    )


def year_earlier(d: dt.date) -> dt.date:
    """The same month and day a year earlier (29 February becomes 28 February)."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def settled(lines: DataFrame, cols: list[str]) -> DataFrame:
    """Paid or refunded lines of real users, with ``uid``, one row per line."""
    df = lines.select(*cols).withColumn("uid", clean_id("user_id")).where(
        F.col("uid").isNotNull() & (F.col("is_test_user") == 0) & F.col("status").isin("paid", "refunded")
    )
    return distinct_lines(df)


def deposit_headcount(lines: DataFrame, window: Window) -> DataFrame:
    """App depositors + sales depositors + team-credited depositors, deliberately not de-duplicated."""
    df = lines.select("line_id", "user_id", "status", "is_test_user", "strategy_type", "channel_attr", "paid_time",
                      "team_names")
    df = df.withColumn("uid", clean_id("user_id")).where(
        (F.col("strategy_type") == "deposit") & (F.col("status") == "paid") & (F.col("is_test_user") == 0)
        & F.col("uid").isNotNull() & ts_in_window("paid_time", window)
    )
    team = F.arrays_overlap(F.col("team_names"), F.array(F.lit("tele_renewal"), F.lit("family_desk")))
    out = df.agg(
        F.count_distinct(F.when(F.col("channel_attr") == "app", F.col("uid"))).alias("app_users"),
        F.count_distinct(F.when(F.col("channel_attr") == "telesales", F.col("uid"))).alias("sales_users"),
        F.count_distinct(F.when(F.coalesce(team, F.lit(False)), F.col("uid"))).alias("team_users"),
    )
    return out.withColumn("headcount", F.col("app_users") + F.col("sales_users") + F.col("team_users"))


SETTLED_COLS = ["line_id", "order_id", "user_id", "status", "is_test_user", "strategy_type", "paid_time",
                "line_amount", "category_l1", "is_normal_price"]


def presale_anchors(lines: DataFrame, kind: str, window: Window) -> DataFrame:
    """One anchor per user: the earliest paid time of a ``kind`` line in the window."""
    src = settled(lines.where((F.col("strategy_type") == kind) & ts_in_window("paid_time", window)), SETTLED_COLS)
    return src.groupBy("uid").agg(F.min("paid_time").alias("anchor"))


def deposit_tail_curve(lines: DataFrame, deposit: Window, campaign: Window) -> DataFrame:
    """Depositors whose first regular-price bundle at or after their deposit falls on each day."""
    spark = lines.sparkSession
    anchors = presale_anchors(lines, "deposit", deposit)
    bundles = settled(
        lines.where(ts_in_window("paid_time", campaign) & is_bundle() & (F.col("is_normal_price") == 1)),
        SETTLED_COLS,
    )
    tails = bundles.join(anchors, "uid").where(F.col("paid_time") >= F.col("anchor"))
    per_user = tails.groupBy("uid").agg(F.to_date(F.min("paid_time")).alias("day"), _dsum("line_amount").alias("amt"))
    daily = per_user.groupBy("day").agg(F.count("*").alias("tail_users"), F.sum("amt").alias("tail_revenue"))
    out = calendar(spark, campaign).join(daily, "day", "left").fillna(0, subset=["tail_users"])
    out = out.withColumn("tail_revenue", F.coalesce("tail_revenue", F.lit(0).cast(DEC)))
    return out.select(
        "day", F.col("tail_users").cast("bigint"), F.col("tail_revenue").cast("double"),
        running("tail_users", "day").cast("bigint").alias("cum_tail_users"),
        running("tail_revenue", "day").cast("double").alias("cum_tail_revenue"),
    )


def reservoir_upgrade_curve(lines: DataFrame, source: Window, upto: dt.date) -> DataFrame:
    """Monthly first bundle upgrades of lead-in buyers from the source start, with running totals."""
    spark = lines.sparkSession
    span = Window(source.start, upto)
    anchors = presale_anchors(lines, "reservoir", source)
    cohort = anchors.agg(F.count("*").alias("cohort_users"))
    ups = settled(
        lines.where(ts_in_window("paid_time", span) & is_bundle() & (F.col("is_normal_price") == 1)), SETTLED_COLS
    ).join(anchors, "uid").where(F.col("paid_time") >= F.col("anchor")).withColumn("month", month_of("paid_time"))
    firsts = ups.groupBy("uid").agg(F.min("month").alias("month")).groupBy("month").agg(
        F.count("*").alias("upgraded_users"))
    monthly = ups.groupBy("month").agg(F.count_distinct("order_id").alias("orders"), _dsum("line_amount").alias("rev"))
    out = (
        month_calendar(spark, span.start, span.end)
        .join(firsts, "month", "left").join(monthly, "month", "left")
        .fillna(0, subset=["upgraded_users", "orders"])
        .withColumn("rev", F.coalesce("rev", F.lit(0).cast(DEC)))
        .transform(attach_one_row, cohort)
    )
    return out.select(
        "month", F.col("upgraded_users").cast("bigint"), F.col("orders").cast("bigint"),
        F.col("rev").cast("double").alias("revenue"),
        running("upgraded_users", "month").cast("bigint").alias("cum_users"),
        running("orders", "month").cast("bigint").alias("cum_orders"),
        running("rev", "month").cast("double").alias("cum_revenue"),
        div_or_null(running("upgraded_users", "month"), "cohort_users").alias("cum_rate"),
    )


def reservoir_conversion_curve(lines: DataFrame, source: Window, campaign: Window) -> DataFrame:
    """Daily first conversions of lead-in buyers to any non-source order, from the source and campaign starts."""
    spark = lines.sparkSession
    src = settled(lines.where((F.col("strategy_type") == "reservoir") & ts_in_window("paid_time", source)),
                  SETTLED_COLS)
    anchors = src.groupBy("uid").agg(F.min("paid_time").alias("anchor"))
    cohort = anchors.agg(F.count("*").alias("source_users"))
    span = Window(source.start, campaign.end)
    conv = (
        settled(lines.where(ts_in_window("paid_time", span)), SETTLED_COLS)
        .join(src.select("order_id").distinct(), "order_id", "left_anti")
        .join(anchors, "uid").where(F.col("paid_time") >= F.col("anchor"))
        .withColumn("day", day_of("paid_time"))
    )
    parts = []
    for series, w in (("from_source", span), ("from_campaign", campaign)):
        c = conv.where(ts_in_window("paid_time", w))
        firsts = c.groupBy("uid").agg(F.min("day").alias("day")).groupBy("day").agg(
            F.count("*").alias("converted_users"))
        rev = c.groupBy("day").agg(_dsum("line_amount").alias("rev"))
        s = (
            calendar(spark, w).join(firsts, "day", "left").join(rev, "day", "left")
            .fillna(0, subset=["converted_users"])
            .withColumn("rev", F.coalesce("rev", F.lit(0).cast(DEC)))
            .withColumn("series", F.lit(series))
        )
        parts.append(s)
    out = parts[0].unionByName(parts[1]).transform(attach_one_row, cohort)
    return out.select(
        "series", "day", F.col("converted_users").cast("bigint"), F.col("rev").cast("double").alias("revenue"),
        running("converted_users", "day", ["series"]).cast("bigint").alias("cum_users"),
        running("rev", "day", ["series"]).cast("double").alias("cum_revenue"),
        div_or_null(running("converted_users", "day", ["series"]), "source_users").alias("cum_rate"),
    )


def window_valid_lines(lines: DataFrame, window: Window, extra=()) -> DataFrame:
    cols = ["line_id", "order_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price",
            "is_test_user", *extra]
    df = lines.select(*dict.fromkeys(cols)).where(ts_in_window("paid_time", window))
    return distinct_lines(valid_lines(df)).withColumn("day", day_of("paid_time"))


def family_share(lines: DataFrame, window: Window) -> DataFrame:
    """Share of bundle orders that are family packs per day, with family revenue."""
    spark = lines.sparkSession
    v = window_valid_lines(lines, window, ["category_l1"])
    daily = v.groupBy("day").agg(
        F.count_distinct(F.when(is_bundle(), F.col("order_id"))).alias("bundle_orders"),
        F.count_distinct(F.when(F.col("category_l1") == "family_pack", F.col("order_id"))).alias("family_orders"),
        F.sum(F.when(F.col("category_l1") == "family_pack", F.col("line_amount").cast(DEC))).alias("fam"),
    )
    out = calendar(spark, window).join(daily, "day", "left").fillna(0, subset=["bundle_orders", "family_orders"])
    return out.select(
        "day", F.col("bundle_orders").cast("bigint"), F.col("family_orders").cast("bigint"),
        div_or_null("family_orders", "bundle_orders").alias("family_share"),
        F.coalesce(F.col("fam").cast("double"), F.lit(0.0)).alias("family_revenue"),
    )


def high_value_renewal(activity: DataFrame, lines: DataFrame, window: Window) -> DataFrame:
    """High-value active users per day and those who bought a bundle that same day."""
    spark = lines.sparkSession
    hv = (
        activity.select("day", "user_id", "pay_status_day")
        .where(day_in_window("day", window) & (F.col("pay_status_day") == "high_value"))
        .select(day_int_to_date("day").alias("day"), clean_id("user_id").alias("uid"))
        .where(F.col("uid").isNotNull()).distinct()
    )
    bundles = window_valid_lines(lines, window, ["category_l1"]).where(is_bundle())
    renewed = bundles.join(hv, ["day", "uid"], "left_semi").groupBy("day").agg(
        F.count_distinct("uid").alias("renewed"), _dsum("line_amount").alias("rev"))
    active = hv.groupBy("day").agg(F.count("*").alias("hv_active"))
    out = (
        calendar(spark, window).join(active, "day", "left").join(renewed, "day", "left")
        .fillna(0, subset=["hv_active", "renewed"])
        .withColumn("revenue", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)))
    )
    return out.select(
        "day", F.col("hv_active").cast("bigint"), F.col("renewed").cast("bigint"),
        div_or_zero("renewed", "hv_active").alias("renewal_rate"), "revenue",
        div_or_zero("revenue", "renewed").alias("aov"),
    )


# Jobs over one data folder with the summer 2026 parameters.

def daily_revenue_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_revenue(t.order_lines, t.crm_orders, CAMPAIGN)


def daily_new_users_job(spark, root: str) -> DataFrame:
    return daily_new_users(Tables(spark, root).registrations, CAMPAIGN)


def deposit_headcount_job(spark, root: str) -> DataFrame:
    return deposit_headcount(Tables(spark, root).order_lines, DEPOSIT_WINDOW)


def deposit_tail_curve_job(spark, root: str) -> DataFrame:
    return deposit_tail_curve(Tables(spark, root).order_lines, DEPOSIT_WINDOW, CAMPAIGN)


def reservoir_upgrade_curve_job(spark, root: str) -> DataFrame:
    return reservoir_upgrade_curve(Tables(spark, root).order_lines, RESERVOIR_WINDOW, CAMPAIGN.end)


def reservoir_conversion_curve_job(spark, root: str) -> DataFrame:
    return reservoir_conversion_curve(Tables(spark, root).order_lines, RESERVOIR_WINDOW, CAMPAIGN)


def family_share_job(spark, root: str) -> DataFrame:
    return family_share(Tables(spark, root).order_lines, CAMPAIGN)


def high_value_renewal_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return high_value_renewal(t.activity_day, t.order_lines, CAMPAIGN)


# Reference SQL (DuckDB) for the packaged summer 2026 jobs, written in plain form.

DAILY_REVENUE_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-07-01', DATE '2026-08-31', INTERVAL 1 DAY) t(d)),
l AS (SELECT DISTINCT * FROM order_lines),
app AS (
  SELECT CAST(paid_time AS DATE) AS day, sum(CAST(line_amount AS DECIMAL(18,2))) AS rev, count(DISTINCT order_id) AS n
  FROM l WHERE channel_attr = 'app' AND paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
  GROUP BY 1
),
sales AS (
  SELECT CAST(pay_time AS DATE) AS day, sum(CAST(amount AS DECIMAL(18,2))) AS rev, count(DISTINCT order_id) AS n
  FROM crm_orders WHERE NOT is_test AND worker_id IS NOT NULL AND worker_id <> 0
    AND pay_time >= TIMESTAMP '2026-07-01' AND pay_time < TIMESTAMP '2026-09-01'
  GROUP BY 1
),
j AS (
  SELECT cal.day, coalesce(app.rev, 0) AS app_revenue, coalesce(app.n, 0) AS app_orders,
         coalesce(sales.rev, 0) AS sales_revenue, coalesce(sales.n, 0) AS sales_orders
  FROM cal LEFT JOIN app USING (day) LEFT JOIN sales USING (day)
)
SELECT day, CAST(app_revenue AS DOUBLE) AS app_revenue, app_orders, CAST(sales_revenue AS DOUBLE) AS sales_revenue,
       sales_orders,
       CAST(app_revenue + sales_revenue AS DOUBLE) AS revenue,
       CAST(sum(app_revenue + sales_revenue) OVER (ORDER BY day) AS DOUBLE) AS cum_revenue
FROM j
"""

DAILY_NEW_USERS_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-07-01', DATE '2026-08-31', INTERVAL 1 DAY) t(d)),
r AS (
  SELECT strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS d, count(*) AS n FROM registrations
  WHERE platform IN ('android', 'ios', 'harmony') AND user_sk > 0 GROUP BY 1
)
SELECT cal.day, coalesce(a.n, 0) AS new_users, coalesce(b.n, 0) AS last_year_new_users,
       sum(coalesce(a.n, 0)) OVER (ORDER BY cal.day) AS cum_new_users
FROM cal LEFT JOIN r a ON a.d = cal.day LEFT JOIN r b ON b.d = cal.day - INTERVAL 1 YEAR
"""

DEPOSIT_HEADCOUNT_SQL = """
WITH d AS (
  SELECT trim(user_id) AS uid, channel_attr, team_names FROM order_lines
  WHERE strategy_type = 'deposit' AND status = 'paid' AND is_test_user = 0 AND trim(user_id) <> ''
    AND paid_time >= TIMESTAMP '2026-05-01' AND paid_time < TIMESTAMP '2026-07-01'
),
c AS (
  SELECT count(DISTINCT uid) FILTER (WHERE channel_attr = 'app') AS app_users,
         count(DISTINCT uid) FILTER (WHERE channel_attr = 'telesales') AS sales_users,
         count(DISTINCT uid) FILTER (WHERE list_contains(team_names, 'tele_renewal')
                                        OR list_contains(team_names, 'family_desk')) AS team_users
  FROM d
)
SELECT app_users, sales_users, team_users, app_users + sales_users + team_users AS headcount FROM c
"""

_SETTLED = """
l AS (
  SELECT DISTINCT * FROM order_lines
),
s AS (
  SELECT *, trim(user_id) AS uid FROM l
  WHERE status IN ('paid', 'refunded') AND is_test_user = 0 AND trim(user_id) <> ''
)"""

DEPOSIT_TAIL_CURVE_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-07-01', DATE '2026-08-31', INTERVAL 1 DAY) t(d)),
""" + _SETTLED + """,
a AS (
  SELECT uid, min(paid_time) AS anchor FROM s WHERE strategy_type = 'deposit'
    AND paid_time >= TIMESTAMP '2026-05-01' AND paid_time < TIMESTAMP '2026-07-01' GROUP BY 1
),
t AS (
  SELECT s.uid, s.paid_time, s.line_amount FROM s JOIN a ON a.uid = s.uid
  WHERE s.category_l1 IN ('bundle', 'family_pack') AND s.is_normal_price = 1
    AND s.paid_time >= TIMESTAMP '2026-07-01' AND s.paid_time < TIMESTAMP '2026-09-01' AND s.paid_time >= a.anchor
),
u AS (SELECT uid, CAST(min(paid_time) AS DATE) AS day, sum(CAST(line_amount AS DECIMAL(18,2))) AS amt FROM t GROUP BY 1),
dd AS (SELECT day, count(*) AS n, sum(amt) AS amt FROM u GROUP BY 1)
SELECT cal.day, coalesce(n, 0) AS tail_users, CAST(coalesce(amt, 0) AS DOUBLE) AS tail_revenue,
       sum(coalesce(n, 0)) OVER (ORDER BY cal.day) AS cum_tail_users,
       CAST(sum(coalesce(amt, 0)) OVER (ORDER BY cal.day) AS DOUBLE) AS cum_tail_revenue
FROM cal LEFT JOIN dd USING (day)
"""

RESERVOIR_UPGRADE_CURVE_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2026-04-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(d)),
""" + _SETTLED + """,
a AS (
  SELECT uid, min(paid_time) AS anchor FROM s WHERE strategy_type = 'reservoir'
    AND paid_time >= TIMESTAMP '2026-04-01' AND paid_time < TIMESTAMP '2026-07-01' GROUP BY 1
),
up AS (
  SELECT s.uid, s.order_id, s.line_amount, CAST(date_trunc('month', s.paid_time) AS DATE) AS month
  FROM s JOIN a ON a.uid = s.uid
  WHERE s.category_l1 IN ('bundle', 'family_pack') AND s.is_normal_price = 1 AND s.paid_time >= a.anchor
    AND s.paid_time >= TIMESTAMP '2026-04-01' AND s.paid_time < TIMESTAMP '2026-09-01'
),
f AS (SELECT month, count(*) AS n FROM (SELECT uid, min(month) AS month FROM up GROUP BY 1) GROUP BY 1),
m AS (SELECT month, count(DISTINCT order_id) AS orders, sum(CAST(line_amount AS DECIMAL(18,2))) AS rev FROM up GROUP BY 1),
j AS (
  SELECT cal.month, coalesce(f.n, 0) AS upgraded_users, coalesce(m.orders, 0) AS orders, coalesce(m.rev, 0) AS rev
  FROM cal LEFT JOIN f USING (month) LEFT JOIN m USING (month)
)
SELECT month, upgraded_users, orders, CAST(rev AS DOUBLE) AS revenue,
       sum(upgraded_users) OVER (ORDER BY month) AS cum_users, sum(orders) OVER (ORDER BY month) AS cum_orders,
       CAST(sum(rev) OVER (ORDER BY month) AS DOUBLE) AS cum_revenue,
       CASE WHEN (SELECT count(*) FROM a) <> 0
            THEN sum(upgraded_users) OVER (ORDER BY month) / (SELECT count(*) FROM a) END AS cum_rate
FROM j
"""

RESERVOIR_CONVERSION_CURVE_SQL = """
WITH """ + _SETTLED.strip() + """,
src AS (
  SELECT * FROM s WHERE strategy_type = 'reservoir'
    AND paid_time >= TIMESTAMP '2026-04-01' AND paid_time < TIMESTAMP '2026-07-01'
),
a AS (SELECT uid, min(paid_time) AS anchor FROM src GROUP BY 1),
conv AS (
  SELECT s.uid, s.paid_time, CAST(s.paid_time AS DATE) AS day, s.line_amount FROM s JOIN a ON a.uid = s.uid
  WHERE s.paid_time >= a.anchor AND s.order_id NOT IN (SELECT order_id FROM src)
    AND s.paid_time >= TIMESTAMP '2026-04-01' AND s.paid_time < TIMESTAMP '2026-09-01'
),
series AS (
  SELECT 'from_source' AS series, DATE '2026-04-01' AS lo
  UNION ALL SELECT 'from_campaign', DATE '2026-07-01'
),
cal AS (
  SELECT series, lo, CAST(d AS DATE) AS day FROM series,
  generate_series(DATE '2026-04-01', DATE '2026-08-31', INTERVAL 1 DAY) t(d) WHERE CAST(d AS DATE) >= lo
),
c2 AS (SELECT series.series, conv.* FROM series JOIN conv ON conv.day >= series.lo),
f AS (SELECT series, day, count(*) AS n FROM (SELECT series, uid, min(day) AS day FROM c2 GROUP BY 1, 2) GROUP BY 1, 2),
r AS (SELECT series, day, sum(CAST(line_amount AS DECIMAL(18,2))) AS rev FROM c2 GROUP BY 1, 2),
j AS (
  SELECT cal.series, cal.day, coalesce(f.n, 0) AS converted_users, coalesce(r.rev, 0) AS rev
  FROM cal LEFT JOIN f ON f.series = cal.series AND f.day = cal.day
  LEFT JOIN r ON r.series = cal.series AND r.day = cal.day
)
SELECT series, day, converted_users, CAST(rev AS DOUBLE) AS revenue,
       sum(converted_users) OVER (PARTITION BY series ORDER BY day) AS cum_users,
       CAST(sum(rev) OVER (PARTITION BY series ORDER BY day) AS DOUBLE) AS cum_revenue,
       CASE WHEN (SELECT count(*) FROM a) <> 0
            THEN sum(converted_users) OVER (PARTITION BY series ORDER BY day) / (SELECT count(*) FROM a) END AS cum_rate
FROM j
"""

_VALID_CAMPAIGN = """
l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT *, trim(user_id) AS uid, CAST(paid_time AS DATE) AS day FROM l
  WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39 AND channel_attr IN ('app', 'telesales')
    AND paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
)"""

FAMILY_SHARE_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-07-01', DATE '2026-08-31', INTERVAL 1 DAY) t(d)),
""" + _VALID_CAMPAIGN + """,
dd AS (
  SELECT day, count(DISTINCT order_id) FILTER (WHERE category_l1 IN ('bundle', 'family_pack')) AS b,
         count(DISTINCT order_id) FILTER (WHERE category_l1 = 'family_pack') AS f,
         sum(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE category_l1 = 'family_pack') AS rev
  FROM v GROUP BY 1
)
SELECT cal.day, coalesce(b, 0) AS bundle_orders, coalesce(f, 0) AS family_orders,
       CASE WHEN coalesce(b, 0) <> 0 THEN f / b END AS family_share, CAST(coalesce(rev, 0) AS DOUBLE) AS family_revenue
FROM cal LEFT JOIN dd USING (day)
"""

HIGH_VALUE_RENEWAL_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-07-01', DATE '2026-08-31', INTERVAL 1 DAY) t(d)),
""" + _VALID_CAMPAIGN + """,
hv AS (
  SELECT DISTINCT strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS day, trim(user_id) AS uid FROM activity_day
  WHERE pay_status_day = 'high_value' AND trim(user_id) <> '' AND day BETWEEN 20260701 AND 20260831
),
b AS (SELECT * FROM v WHERE category_l1 IN ('bundle', 'family_pack')),
rn AS (
  SELECT b.day, count(DISTINCT b.uid) AS renewed, sum(CAST(b.line_amount AS DECIMAL(18,2))) AS rev
  FROM b WHERE EXISTS (SELECT 1 FROM hv WHERE hv.day = b.day AND hv.uid = b.uid) GROUP BY 1
),
ha AS (SELECT day, count(*) AS n FROM hv GROUP BY 1)
SELECT cal.day, coalesce(ha.n, 0) AS hv_active, coalesce(rn.renewed, 0) AS renewed,
       CASE WHEN coalesce(ha.n, 0) <> 0 THEN coalesce(rn.renewed, 0) / ha.n ELSE 0 END AS renewal_rate,
       CAST(coalesce(rn.rev, 0) AS DOUBLE) AS revenue,
       CASE WHEN coalesce(rn.renewed, 0) <> 0 THEN CAST(rn.rev AS DOUBLE) / rn.renewed ELSE 0 END AS aov
FROM cal LEFT JOIN ha USING (day) LEFT JOIN rn USING (day)
"""
