"""Monthly growth: active users and retention, registrations and LTV, engagement and structure.

The core frame is one row per user and month (``user_months``). Money is
summed per user-month before any label or behaviour is joined, and month
offsets are self-joins on ``add_months`` so that a missing month is never
mistaken for the previous one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import Window
from cohortica.functions.dates import day_int_to_date, day_in_window, month_of, ts_in_window
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import channel_of, is_bundle, layer_of, traffic_type
from cohortica.functions.ratios import div_or_null
from cohortica.operators.filters import distinct_lines
from cohortica.operators.joins import attach_one_row
from cohortica.operators.periods import period_predicate
from cohortica.sources.tables import Tables

DEC = "decimal(18,2)"


def month_window(month: dt.date) -> Window:
    first = month.replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return Window(first, nxt - dt.timedelta(days=1))


def _months_back(month: dt.date, n: int) -> dt.date:
    y, m = divmod(month.year * 12 + month.month - 1 - n, 12)
    return dt.date(y, m + 1, 1)


def activity_rows(activity: DataFrame) -> DataFrame:
    """Distinct activity rows with ``uid``, ``date`` and ``month``."""
    return (
        activity.dropDuplicates()
        .withColumn("uid", clean_id("user_id")).where(F.col("uid").isNotNull())
        .withColumn("date", day_int_to_date("day"))
        .withColumn("month", F.trunc("date", "month"))
    )


def user_months(activity: DataFrame, amounts: tuple[str, ...] = ()) -> DataFrame:
    """One row per user and month: summed amount (and other ``amounts``) and the labels of the month's first row.

    First row: earliest day, then smallest attribution, grade and pay status,
    nulls last; chosen with ``min_by`` in the same aggregate, no window.
    """
    rows = activity_rows(activity)
    order = F.struct(
        F.col("day"),
        F.col("channel_attr").isNull(), F.col("channel_attr"),
        F.col("grade_name").isNull(), F.col("grade_name"),
        F.col("pay_status_month").isNull(), F.col("pay_status_month"),
    )
    return rows.groupBy("uid", "month").agg(
        F.sum(F.col("paid_amount").cast(DEC)).alias("amt"),
        *[F.sum(F.col(c).cast(DEC)).alias(c) for c in amounts],
        F.min_by(F.struct(F.col("grade_name"), F.col("pay_status_month").alias("pay_status")), order).alias("first"),
    ).select("uid", "month", "amt", "first.grade_name", "first.pay_status", *amounts)


def with_next_months(um: DataFrame, offsets=(1,)) -> DataFrame:
    """Flag whether the user is active ``k`` calendar months later, for each offset k."""
    keys = um.select("uid", "month")
    out = um
    for k in offsets:
        later = keys.select("uid", F.add_months("month", -k).alias("month")).withColumn(f"active_{k}", F.lit(True))
        out = out.join(later, ["uid", "month"], "left").fillna(False, subset=[f"active_{k}"])
    return out


def monthly_active(activity: DataFrame) -> DataFrame:
    """Active users, payers, paid amount and next-month retained users per month and first-day labels."""
    um = with_next_months(user_months(activity))
    return um.groupBy("month", "grade_name", "pay_status").agg(
        F.count("*").alias("active_users"),
        F.count_if(F.col("amt") > 0).alias("payers"),
        F.sum("amt").cast("double").alias("paid_amount"),
        F.count_if("active_1").alias("retained_users"),
    )


def monthly_active_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active(Tables(spark, root).activity_day)


def monthly_totals(activity: DataFrame) -> DataFrame:
    """Active users, payers and paid amount per month over all labels."""
    return user_months(activity).groupBy("month").agg(
        F.count("*").alias("active_users"),
        F.count_if(F.col("amt") > 0).alias("payers"),
        F.sum("amt").alias("paid_amount"),
    )


def month_comparison(activity: DataFrame, month: dt.date) -> DataFrame:
    """A month's totals against the previous month and the same month last year."""
    spark = activity.sparkSession
    wanted = [("value", month), ("prev_value", _months_back(month, 1)), ("ly_value", _months_back(month, 12))]
    totals = monthly_totals(
        activity.where(_any_month_pred([m for _, m in wanted]))
    ).unpivot("month", ["active_users", "payers", "paid_amount"], "metric", "v")
    grid = spark.createDataFrame([(m,) for m in ("active_users", "payers", "paid_amount")], "metric string")
    out = grid
    for name, m in wanted:
        part = totals.where(F.col("month") == F.lit(m)).select("metric", F.col("v").cast("double").alias(name))
        out = out.join(part, "metric", "left")
    out = out.fillna(0.0, subset=[n for n, _ in wanted])
    return out.select(
        "metric", "value", "prev_value", "ly_value",
        (div_or_null("value", "prev_value") - 1).alias("mom_change"),
        (div_or_null("value", "ly_value") - 1).alias("yoy_change"),
    )


def _any_month_pred(months: list[dt.date]):
    pred = None
    for m in months:
        p = day_in_window("day", month_window(m))
        pred = p if pred is None else pred | p
    return pred


def month_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return month_comparison(Tables(spark, root).activity_day, dt.date(2026, 6, 1))


def is_old_unpaid() -> Column:
    """Whether a user-month's ``pay_status`` names an old user who never paid."""
    return F.coalesce(F.lower(F.trim("pay_status")).startswith("old_unpaid"), F.lit(False))


def active_structure(activity: DataFrame) -> DataFrame:
    """Active users split into old-unpaid and other, with each group's part of the yearly change."""
    um = user_months(activity).withColumn("user_group", F.when(is_old_unpaid(), "old_unpaid").otherwise("other"))
    g = um.groupBy("month", "user_group").agg(F.count("*").alias("active_users"))
    ly = g.select(F.add_months("month", 12).alias("month"), "user_group", F.col("active_users").alias("ly"))
    out = g.join(ly, ["month", "user_group"], "left").withColumn("ly_active_users", F.coalesce("ly", F.lit(0)))
    # A group without users this year still had some last year.
    per_month = g.select("month", "active_users").union(ly.select("month", F.negative("ly"))).groupBy("month").agg(
        F.sum("active_users").alias("month_change"))
    return (
        out.join(per_month, "month")
        .withColumn("change", F.col("active_users") - F.col("ly_active_users"))
        .select("month", "user_group", "active_users", F.col("ly_active_users").cast("bigint"),
                F.col("change").cast("bigint"), div_or_null("change", "month_change").alias("contribution"))
    )


def active_structure_job(spark: SparkSession, root: str) -> DataFrame:
    return active_structure(Tables(spark, root).activity_day)


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Month +1 and +2 retention by first-day layer, with last year's rates for the same layer."""
    um = with_next_months(user_months(activity), (1, 2)).withColumn("layer", layer_of("pay_status"))
    last_month = um.agg(F.max("month").alias("last_month"))
    g = um.groupBy("month", "layer").agg(
        F.count("*").alias("active_users"),
        F.count_if("active_1").alias("retained_1"),
        F.count_if("active_2").alias("retained_2"),
    ).transform(attach_one_row, last_month)
    g = (
        g.withColumn("rate_1", F.when(F.add_months("month", 1) <= F.col("last_month"),
                                      div_or_null("retained_1", "active_users")))
        .withColumn("rate_2", F.when(F.add_months("month", 2) <= F.col("last_month"),
                                     div_or_null("retained_2", "active_users")))
    )
    ly = g.select(F.add_months("month", 12).alias("month"), "layer", F.col("rate_1").alias("ly_rate_1"),
                  F.col("rate_2").alias("ly_rate_2"))
    return g.join(ly, ["month", "layer"], "left").select(
        "month", "layer", "active_users", "retained_1", "retained_2", "rate_1", "rate_2", "ly_rate_1", "ly_rate_2")


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(Tables(spark, root).activity_day)


def revenue_drivers(activity: DataFrame, month: dt.date) -> DataFrame:
    """Yearly revenue change split into users, conversion and AOV effects by ordered substitution."""
    then = _months_back(month, 12)
    t = monthly_totals(activity.where(_any_month_pred([month, then])))
    now_row = t.where(F.col("month") == F.lit(month)).select(
        F.col("active_users").cast("double").alias("u1"), F.col("payers").cast("double").alias("p1"),
        F.col("paid_amount").cast("double").alias("r1"))
    then_row = t.where(F.col("month") == F.lit(then)).select(
        F.col("active_users").cast("double").alias("u0"), F.col("payers").cast("double").alias("p0"),
        F.col("paid_amount").cast("double").alias("r0"))
    spark = activity.sparkSession
    # Either month may be absent; its figures are then 0.
    j = attach_one_row(attach_one_row(spark.range(1).select(), now_row), then_row)
    j = j.fillna(0.0, subset=["u1", "p1", "r1", "u0", "p0", "r0"])
    c1, c0 = div_or_null("p1", "u1"), div_or_null("p0", "u0")
    a1, a0 = div_or_null("r1", "p1"), div_or_null("r0", "p0")
    ok = (F.col("u0") != 0) & (F.col("p0") != 0) & (F.col("p1") != 0)
    return j.select(
        F.col("r1").alias("revenue_now"), F.col("r0").alias("revenue_then"),
        F.when(ok, (F.col("u1") - F.col("u0")) * c0 * a0).alias("users_effect"),
        F.when(ok, F.col("u1") * (c1 - c0) * a0).alias("conversion_effect"),
        F.when(ok, F.col("u1") * c1 * (a1 - a0)).alias("aov_effect"),
    )


def revenue_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_drivers(Tables(spark, root).activity_day, dt.date(2026, 6, 1))


# Registration cohorts -------------------------------------------------------------------------

MOBILE = ("android", "ios", "harmony")


def new_registrations(regs: DataFrame) -> DataFrame:
    """Mobile registrations, one per user (earliest registration time)."""
    r = (
        regs.where(F.col("platform").isin(*MOBILE) & (F.col("user_sk") > 0))
        .withColumn("uid", clean_id("user_id")).where(F.col("uid").isNotNull())
    )
    first = r.groupBy("uid").agg(
        F.min_by(F.struct("regist_time", "platform", "channel_l1", "channel_l2"),
                 F.struct("regist_time", "platform", "channel_l1", "channel_l2")).alias("r"))
    return first.select("uid", "r.*").withColumn("month", month_of("regist_time"))


def registration_cohorts(regs: DataFrame, lines: DataFrame, activity: DataFrame | None = None,
                         windows: list[tuple[str, Window]] | None = None) -> DataFrame:
    """Per registration month, platform and channel labels: registrations, same-month payers, retention.

    Without ``activity`` the retention column is left out. With ``windows``, only registrations and payments
    inside them count.
    """
    reg = new_registrations(regs)
    if windows:
        reg = reg.where(period_predicate("regist_time", windows))
        lines = lines.where(period_predicate("paid_time", windows))
    paid = distinct_lines(
        lines.select("line_id", "user_id", "status", "is_test_user", "paid_time", "received_amount")
        .where(F.col("status").isin("paid", "refunded") & (F.col("is_test_user") == 0) & F.col("paid_time").isNotNull())
    ).select(clean_id("user_id").alias("uid"), month_of("paid_time").alias("month"), "received_amount")
    pay = paid.join(reg.select("uid", "month"), ["uid", "month"], "left_semi").groupBy("uid").agg(
        F.sum(F.col("received_amount").cast(DEC)).alias("pay"))
    out = reg.join(pay, "uid", "left")
    aggs = [F.count("*").alias("registrations"), F.count("pay").alias("payers"),
            F.coalesce(F.sum("pay"), F.lit(0).cast(DEC)).cast("double").alias("pay_amount")]
    if activity is not None:
        act = monthly_actives(activity).withColumnRenamed("month", "m")
        ret = (
            act.join(reg.select("uid", "month"), "uid").where(F.col("m") == F.add_months("month", 1))
            .select("uid").withColumn("retained", F.lit(True))
        )
        out = out.join(ret, "uid", "left")
        aggs.append(F.count("retained").alias("retained"))
    return out.groupBy("month", "platform", "channel_l1", "channel_l2").agg(*aggs)


def registration_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registration_cohorts(t.registrations, t.order_lines, t.activity_day)


def new_user_ltv(cohorts: DataFrame) -> DataFrame:
    """Pay rate, LTV and AOV per month and platform as ratios of summed cells."""
    g = cohorts.groupBy("month", "platform").agg(
        F.sum("registrations").alias("registrations"), F.sum("payers").alias("payers"),
        F.sum(F.col("pay_amount").cast(DEC)).cast("double").alias("pay_amount"))
    return g.select(
        "month", "platform", "registrations", "payers", "pay_amount",
        div_or_null("payers", "registrations").alias("pay_rate"),
        div_or_null("pay_amount", "registrations").alias("ltv"),
        div_or_null("pay_amount", "payers").alias("aov"),
    )


def new_user_ltv_job(spark: SparkSession, root: str) -> DataFrame:
    return new_user_ltv(_cohorts(spark, root, with_activity=False))


def _cohorts(spark, root, with_activity=True) -> DataFrame:
    t = Tables(spark, root)
    return registration_cohorts(t.registrations, t.order_lines, t.activity_day if with_activity else None)


def traffic_cells(cohorts: DataFrame) -> DataFrame:
    g = cohorts.withColumn("traffic", traffic_type("channel_l1")).groupBy("month", "traffic").agg(
        F.sum("registrations").alias("registrations"), F.sum("payers").alias("payers"),
        F.sum(F.col("pay_amount").cast(DEC)).cast("double").alias("pay_amount"))
    tot = g.groupBy("month").agg(F.sum("registrations").alias("all_regs"))
    return g.join(tot, "month")


def traffic_mix(cohorts: DataFrame) -> DataFrame:
    """Free against paid acquisition per registration month."""
    g = traffic_cells(cohorts)
    return g.select(
        "month", "traffic", "registrations", div_or_null("registrations", "all_regs").alias("share"),
        div_or_null("payers", "registrations").alias("pay_rate"),
        div_or_null("pay_amount", "registrations").alias("ltv"),
        div_or_null("pay_amount", "payers").alias("aov"),
    )


def traffic_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return traffic_mix(_cohorts(spark, root, with_activity=False))


def ltv_mix_quality(cohorts: DataFrame, month: dt.date) -> DataFrame:
    """Split the yearly change of a month's new-user LTV into traffic-mix and quality parts."""
    then = _months_back(month, 12)
    g = traffic_cells(cohorts).withColumn("s", div_or_null("registrations", "all_regs")).withColumn(
        "l", F.coalesce(div_or_null("pay_amount", "registrations"), F.lit(0.0)))
    now = g.where(F.col("month") == F.lit(month)).select("traffic", F.col("s").alias("s1"), F.col("l").alias("l1"))
    old = g.where(F.col("month") == F.lit(then)).select("traffic", F.col("s").alias("s0"), F.col("l").alias("l0"))
    j = now.join(old, "traffic", "full").fillna(0.0, subset=["s1", "l1", "s0", "l0"])
    parts = j.agg(
        F.sum((F.col("s1") - F.col("s0")) * F.col("l0")).alias("mix_effect"),
        F.sum(F.col("s1") * (F.col("l1") - F.col("l0"))).alias("quality_effect"),
    )
    overall = cohorts.groupBy("month").agg(
        div_or_null(F.sum(F.col("pay_amount").cast(DEC)).cast("double"), F.sum("registrations")).alias("ltv"))
    ltv_now = overall.where(F.col("month") == F.lit(month)).agg(F.max("ltv").alias("ltv_now"))
    ltv_then = overall.where(F.col("month") == F.lit(then)).agg(F.max("ltv").alias("ltv_then"))
    return ltv_now.transform(attach_one_row, ltv_then).transform(attach_one_row, parts).select(
        "ltv_now", "ltv_then", (F.col("ltv_now") - F.col("ltv_then")).alias("change"), "mix_effect", "quality_effect")


def ltv_mix_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return ltv_mix_quality(_cohorts(spark, root, with_activity=False), dt.date(2026, 6, 1))


# Engagement --------------------------------------------------------------------------------------

def counted_behavior(behavior: DataFrame, students_only: bool) -> DataFrame:
    """Main-app mobile consumer rows of real users, exact repeats once, with ``uid`` and ``month``."""
    b = behavior.where(
        (F.col("app_product") == "main_app") & F.col("client_os").isin(*MOBILE)
        & (F.col("user_kind") == "consumer") & (F.col("is_test_user") == 0)
    )
    if students_only:
        b = b.where(F.col("role") == "student")
    return (
        b.dropDuplicates().withColumn("uid", clean_id("user_id")).where(F.col("uid").isNotNull())
        .withColumn("month", F.trunc(day_int_to_date("day"), "month"))
    )


def monthly_actives(activity: DataFrame) -> DataFrame:
    return (
        activity.select(clean_id("user_id").alias("uid"), F.trunc(day_int_to_date("day"), "month").alias("month"))
        .where(F.col("uid").isNotNull()).distinct()
    )


def _user_days(rows: DataFrame, flags: list[str], counts: list[str]) -> DataFrame:
    return rows.groupBy("uid", "month", "day").agg(
        *[F.max(f).alias(f) for f in flags], *[F.sum(c).alias(c) for c in counts])


def learning_engagement(activity: DataFrame, behavior: DataFrame) -> DataFrame:
    """Monthly learners, learning rate, sessions, topics and app time among active users."""
    act = monthly_actives(activity)
    rows = counted_behavior(behavior, students_only=True).join(act, ["uid", "month"], "left_semi")
    ud = _user_days(rows, ["is_learn_active"], ["learn_sessions", "learn_topics", "app_seconds"])
    per_user = ud.groupBy("uid", "month").agg(
        F.max("is_learn_active").alias("learner"),
        F.sum(F.when(F.col("is_learn_active") == 1, F.col("learn_sessions"))).alias("sessions"),
        F.sum(F.when(F.col("is_learn_active") == 1, F.col("learn_topics"))).alias("topics"),
        F.sum("app_seconds").alias("app_seconds"),
    )
    m = per_user.groupBy("month").agg(
        F.count_if(F.col("learner") == 1).alias("learners"),
        F.sum(F.when(F.col("learner") == 1, F.col("sessions"))).alias("sessions"),
        F.sum(F.when(F.col("learner") == 1, F.col("topics"))).alias("topics"),
        F.sum("app_seconds").alias("app_seconds"),
    )
    a = act.groupBy("month").agg(F.count("*").alias("active_users"))
    out = a.join(m, "month", "left").fillna(0, subset=["learners", "sessions", "topics", "app_seconds"])
    return out.select(
        "month", "active_users", F.col("learners").cast("bigint"),
        div_or_null("learners", "active_users").alias("learning_rate"),
        F.col("sessions").cast("bigint"), F.col("topics").cast("bigint"),
        (F.col("app_seconds") / 3600.0).alias("app_hours"),
        div_or_null("sessions", "learners").alias("sessions_per_learner"),
    )


def learning_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return learning_engagement(t.activity_day, t.behavior_day)


def video_engagement(activity: DataFrame, behavior: DataFrame) -> DataFrame:
    """Monthly valid video viewers, starts, time and completion among active users."""
    act = monthly_actives(activity)
    rows = counted_behavior(behavior, students_only=False).join(act, ["uid", "month"], "left_semi")
    ud = _user_days(rows, ["is_valid_video"], ["video_starts", "video_completes", "attentive_views",
                                               "video_seconds"]).where(F.col("is_valid_video") == 1)
    per_user = ud.groupBy("uid", "month").agg(
        F.sum("video_starts").alias("starts"), F.sum("video_completes").alias("completes"),
        F.sum("attentive_views").alias("attentive"), F.sum("video_seconds").alias("secs"))
    m = per_user.groupBy("month").agg(
        F.count("*").alias("viewers"), F.sum("starts").alias("starts"), F.sum("completes").alias("completes"),
        F.sum("attentive").alias("attentive"), F.sum("secs").alias("secs"),
        F.count_if(F.col("completes") > 0).alias("completing"))
    a = act.groupBy("month").agg(F.count("*").alias("active_users"))
    out = a.join(m, "month", "left").fillna(0, subset=["viewers", "starts", "completes", "attentive", "secs",
                                                       "completing"])
    hours = F.col("secs") / 3600.0
    return out.select(
        "month", F.col("viewers").cast("bigint"), div_or_null("viewers", "active_users").alias("view_rate"),
        F.col("starts").cast("bigint"), F.col("completes").cast("bigint"), F.col("attentive").cast("bigint"),
        hours.alias("video_hours"), div_or_null("completes", "starts").alias("completion_by_plays"),
        div_or_null("completing", "viewers").alias("completion_by_users"),
        div_or_null("starts", "viewers").alias("starts_per_viewer"),
        div_or_null(hours, "viewers").alias("hours_per_viewer"),
    )


def video_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return video_engagement(t.activity_day, t.behavior_day)


def practice_engagement(activity: DataFrame, behavior: DataFrame) -> DataFrame:
    """Monthly exercise and problem reach, completion, practice time and attempt-weighted accuracy."""
    act = monthly_actives(activity)
    rows = counted_behavior(behavior, students_only=False).join(act, ["uid", "month"], "left_semi")
    ud = _user_days(rows, [], ["exercise_cnt", "problem_cnt"])
    reach = ud.groupBy("month").agg(
        F.count_distinct(F.when(F.col("exercise_cnt") > 0, F.col("uid"))).alias("exercisers"),
        F.count_distinct(F.when(F.col("problem_cnt") > 0, F.col("uid"))).alias("problem_users"))
    rated = F.col("problem_correct_rate").isNotNull()
    sums = rows.groupBy("month").agg(
        F.sum("exercise_cnt").alias("exercises"), F.sum("exercise_done").alias("exercises_done"),
        F.sum("problem_cnt").alias("problems"),
        F.sum(F.when(rated, F.col("problem_correct_rate") * F.col("problem_cnt"))).alias("correct"),
        F.sum(F.when(rated, F.col("problem_cnt"))).alias("attempts"),
        F.sum("practice_seconds").alias("secs"))
    a = act.groupBy("month").agg(F.count("*").alias("active_users"))
    out = a.join(reach, "month", "left").join(sums, "month", "left").fillna(
        0, subset=["exercisers", "problem_users", "exercises", "exercises_done", "problems", "secs"])
    return out.select(
        "month", F.col("exercisers").cast("bigint"), F.col("problem_users").cast("bigint"),
        div_or_null("exercisers", "active_users").alias("exercise_rate"),
        div_or_null("problem_users", "active_users").alias("problem_rate"),
        F.col("exercises").cast("bigint"), F.col("exercises_done").cast("bigint"),
        div_or_null("exercises_done", "exercises").alias("completion"),
        F.col("problems").cast("bigint"), div_or_null("correct", "attempts").alias("accuracy"),
        (F.col("secs") / 3600.0).alias("practice_hours"),
    )


def practice_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return practice_engagement(t.activity_day, t.behavior_day)


# Pools and mixes ------------------------------------------------------------------------------------

def active_pool_orders(activity: DataFrame, lines: DataFrame, month: dt.date, cutoff: dt.date) -> DataFrame:
    """Month-to-date active pool joined to its whole-month orders, by bundle, other and all."""
    spark = activity.sparkSession
    pool = (
        activity.where(day_in_window("day", Window(month.replace(day=1), cutoff)))
        .select(clean_id("user_id").alias("uid")).where(F.col("uid").isNotNull()).distinct()
    )
    mw = month_window(month)
    ol = distinct_lines(
        lines.select("line_id", "order_id", "user_id", "paid_time", "line_amount", "category_l1")
        .where(ts_in_window("paid_time", mw))
    ).withColumn("uid", clean_id("user_id")).join(pool, "uid", "left_semi")
    ol = ol.withColumn("product_class", F.when(is_bundle(), "bundle").otherwise("other"))
    cells = ol.groupingSets([["product_class"], []], "product_class").agg(
        F.count_distinct("uid").alias("buyers"), F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("line_amount").cast(DEC)).cast("double").alias("revenue"),
        F.grouping("product_class").alias("_g"),
    ).withColumn("product_class", F.when(F.col("_g") == 1, "all").otherwise(F.col("product_class")))
    grid = spark.createDataFrame([("bundle",), ("other",), ("all",)], "product_class string")
    n = pool.agg(F.count("*").alias("pool_users"))
    out = grid.join(cells, "product_class", "left").transform(attach_one_row, n).fillna(0, subset=["buyers", "orders"]).fillna(
        0.0, subset=["revenue"])
    return out.select(
        "product_class", "pool_users", "buyers", "orders", "revenue",
        div_or_null("buyers", "pool_users").alias("conversion"), div_or_null("revenue", "buyers").alias("aov"))


def active_pool_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return active_pool_orders(t.activity_day, t.order_lines, dt.date(2026, 8, 1), dt.date(2026, 8, 10))


def plan_product_mix(activity: DataFrame, month: dt.date) -> DataFrame:
    """Plan against non-plan purchases in a month from the activity amounts."""
    rows = activity.where(day_in_window("day", month_window(month))).dropDuplicates().withColumn(
        "uid", clean_id("user_id")).where(F.col("uid").isNotNull())
    per_user = rows.groupBy("uid").agg(
        F.sum(F.col("plan_amount").cast(DEC)).alias("plan"), F.sum(F.col("nonplan_amount").cast(DEC)).alias("non_plan"))
    long = per_user.unpivot("uid", ["plan", "non_plan"], "kind", "amt")
    g = long.groupBy("kind").agg(F.count_if(F.col("amt") > 0).alias("payers"), F.sum("amt").alias("rev"))
    spark = activity.sparkSession
    grid = spark.createDataFrame([("plan",), ("non_plan",)], "kind string")
    n = per_user.agg(F.count("*").alias("active_users"))
    tot = g.agg(F.sum("rev").alias("all_rev"))
    out = grid.join(g, "kind", "left").transform(attach_one_row, n).transform(attach_one_row, tot).fillna(0, subset=["payers"])
    return out.select(
        "kind", "active_users", F.col("payers").cast("bigint"),
        F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue"),
        div_or_null("payers", "active_users").alias("pay_rate"),
        div_or_null(F.col("rev").cast("double"), F.col("all_rev").cast("double")).alias("revenue_share"),
    )


def plan_product_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_product_mix(Tables(spark, root).activity_day, dt.date(2026, 6, 1))


# Sketch answers above this estimate are trusted; smaller groups are recounted exactly.
EXACT_BELOW = 2_000


def approx_monthly_active(activity: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct active users per month and channel.

    A mergeable HLL sketch per group gives the estimate (about 1% error at
    lg_k 14). Groups whose estimate is small are recounted exactly, so small
    counts are exact and the exact pass touches only bounded groups.
    """
    rows = (
        activity.select(clean_id("user_id").alias("uid"), F.trunc(day_int_to_date("day"), "month").alias("month"),
                        channel_of("channel_attr").alias("ch"))
        .where(F.col("uid").isNotNull())
        .select("uid", "month", F.explode(F.array_compact(F.array("ch", F.lit("total")))).alias("channel"))
    )
    est = rows.groupBy("month", "channel").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select("month", "channel")
    exact = rows.join(F.broadcast(small), ["month", "channel"], "left_semi").groupBy("month", "channel").agg(
        F.count_distinct("uid").alias("exact"))
    return est.join(exact, ["month", "channel"], "left").select(
        "month", "channel", F.coalesce("exact", "est").cast("double").alias("active_users"))


def approx_monthly_active_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_active(Tables(spark, root).activity_day)


# Reference SQL (DuckDB) for the packaged jobs, written in plain form ---------------------------

_USER_MONTHS = """
a AS (SELECT DISTINCT * FROM activity_day),
r AS (
  SELECT *, trim(user_id) AS uid,
         CAST(date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM a WHERE trim(user_id) <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid, month ORDER BY day, channel_attr NULLS LAST,
                               grade_name NULLS LAST, pay_status_month NULLS LAST) AS rn
  FROM r
),
um AS (
  SELECT r.uid, r.month, sum(CAST(r.paid_amount AS DECIMAL(18,2))) AS amt,
         any_value(f.grade_name) AS grade_name, any_value(f.pay_status_month) AS pay_status
  FROM r JOIN ranked f ON f.uid = r.uid AND f.month = r.month AND f.rn = 1
  GROUP BY 1, 2
)"""

# Reference SQL: monthly active users by first-day labels.
MONTHLY_ACTIVE_SQL = "WITH " + _USER_MONTHS.strip() + """
SELECT um.month, grade_name, pay_status, count(*) AS active_users, count(*) FILTER (WHERE amt > 0) AS payers,
       CAST(sum(amt) AS DOUBLE) AS paid_amount,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM um n WHERE n.uid = um.uid AND n.month = um.month + INTERVAL 1 MONTH))
         AS retained_users
FROM um GROUP BY 1, 2, 3
"""

# Reference SQL: June 2026 against May 2026 and June 2025.
MONTH_COMPARISON_SQL = "WITH " + _USER_MONTHS.strip() + """,
t AS (SELECT month, count(*) AS active_users, count(*) FILTER (WHERE amt > 0) AS payers,
             CAST(sum(amt) AS DOUBLE) AS paid_amount FROM um GROUP BY 1),
l AS (
  SELECT month, 'active_users' AS metric, CAST(active_users AS DOUBLE) AS v FROM t
  UNION ALL SELECT month, 'payers', payers FROM t
  UNION ALL SELECT month, 'paid_amount', paid_amount FROM t
),
m AS (SELECT * FROM (VALUES ('active_users'), ('payers'), ('paid_amount')) x(metric)),
j AS (
  SELECT m.metric, coalesce(a.v, 0) AS value, coalesce(b.v, 0) AS prev_value, coalesce(c.v, 0) AS ly_value
  FROM m LEFT JOIN l a ON a.metric = m.metric AND a.month = DATE '2026-06-01'
  LEFT JOIN l b ON b.metric = m.metric AND b.month = DATE '2026-05-01'
  LEFT JOIN l c ON c.metric = m.metric AND c.month = DATE '2025-06-01'
)
SELECT metric, value, prev_value, ly_value,
       CASE WHEN prev_value <> 0 THEN value / prev_value - 1 END AS mom_change,
       CASE WHEN ly_value <> 0 THEN value / ly_value - 1 END AS yoy_change
FROM j
"""

# Reference SQL: old-unpaid against other active users with yearly contributions.
ACTIVE_STRUCTURE_SQL = "WITH " + _USER_MONTHS.strip() + """,
g AS (
  SELECT month, CASE WHEN lower(trim(pay_status)) LIKE 'old_unpaid%' THEN 'old_unpaid' ELSE 'other' END AS user_group,
         count(*) AS active_users FROM um GROUP BY 1, 2
),
j AS (
  SELECT g.month, g.user_group, g.active_users, coalesce(p.active_users, 0) AS ly_active_users
  FROM g LEFT JOIN g p ON p.user_group = g.user_group AND p.month = g.month - INTERVAL 12 MONTH
),
m AS (SELECT month, sum(n) AS d FROM (SELECT month, active_users AS n FROM g
      UNION ALL SELECT CAST(month + INTERVAL 12 MONTH AS DATE), -active_users FROM g) GROUP BY 1)
SELECT j.month, user_group, active_users, ly_active_users, active_users - ly_active_users AS change,
       CASE WHEN m.d <> 0 THEN (active_users - ly_active_users) / m.d END AS contribution
FROM j JOIN m USING (month)
"""

# Reference SQL: +1 and +2 month retention by layer.
COHORT_RETENTION_SQL = "WITH " + _USER_MONTHS.strip() + """,
lm AS (SELECT max(month) AS last_month FROM um),
x AS (
  SELECT um.*, CASE WHEN pay_status IN ('new', 'new_user') THEN 'new'
                    WHEN pay_status IN ('old_unpaid', 'old_unpaid_user') THEN 'old_unpaid'
                    WHEN pay_status IN ('renewal', 'renewal_user') THEN 'renewal'
                    WHEN pay_status = 'high_value' THEN 'high_value' ELSE 'unmapped' END AS layer,
         EXISTS (SELECT 1 FROM um n WHERE n.uid = um.uid AND n.month = um.month + INTERVAL 1 MONTH) AS r1,
         EXISTS (SELECT 1 FROM um n WHERE n.uid = um.uid AND n.month = um.month + INTERVAL 2 MONTH) AS r2
  FROM um
),
g AS (
  SELECT month, layer, count(*) AS active_users, count(*) FILTER (WHERE r1) AS retained_1,
         count(*) FILTER (WHERE r2) AS retained_2 FROM x GROUP BY 1, 2
),
rt AS (
  SELECT g.*, CASE WHEN month + INTERVAL 1 MONTH <= (SELECT last_month FROM lm) THEN retained_1 / active_users END AS rate_1,
         CASE WHEN month + INTERVAL 2 MONTH <= (SELECT last_month FROM lm) THEN retained_2 / active_users END AS rate_2
  FROM g
)
SELECT a.month, a.layer, a.active_users, a.retained_1, a.retained_2, a.rate_1, a.rate_2,
       b.rate_1 AS ly_rate_1, b.rate_2 AS ly_rate_2
FROM rt a LEFT JOIN rt b ON b.layer = a.layer AND b.month = a.month - INTERVAL 12 MONTH
"""

# Reference SQL: June 2026 against June 2025 revenue drivers.
REVENUE_DRIVERS_SQL = "WITH " + _USER_MONTHS.strip() + """,
t AS (SELECT month, CAST(count(*) AS DOUBLE) AS u, CAST(count(*) FILTER (WHERE amt > 0) AS DOUBLE) AS p,
             CAST(sum(amt) AS DOUBLE) AS r FROM um GROUP BY 1),
j AS (
  SELECT coalesce(a.u, 0) AS u1, coalesce(a.p, 0) AS p1, coalesce(a.r, 0) AS r1,
         coalesce(b.u, 0) AS u0, coalesce(b.p, 0) AS p0, coalesce(b.r, 0) AS r0
  FROM (SELECT 1) one(k) LEFT JOIN t a ON a.month = DATE '2026-06-01' LEFT JOIN t b ON b.month = DATE '2025-06-01'
)
SELECT r1 AS revenue_now, r0 AS revenue_then,
       CASE WHEN u0 <> 0 AND p0 <> 0 AND p1 <> 0 THEN (u1 - u0) * (p0 / u0) * (r0 / p0) END AS users_effect,
       CASE WHEN u0 <> 0 AND p0 <> 0 AND p1 <> 0 THEN u1 * (p1 / u1 - p0 / u0) * (r0 / p0) END AS conversion_effect,
       CASE WHEN u0 <> 0 AND p0 <> 0 AND p1 <> 0 THEN u1 * (p1 / u1) * (r1 / p1 - r0 / p0) END AS aov_effect
FROM j
"""

_REG_CELLS = """
reg0 AS (
  SELECT trim(user_id) AS uid, regist_time, platform, channel_l1, channel_l2 FROM registrations
  WHERE platform IN ('android', 'ios', 'harmony') AND user_sk > 0 AND trim(user_id) <> ''
),
reg AS (
  SELECT uid, arg_min(platform, (regist_time, platform, channel_l1, channel_l2)) AS platform,
         arg_min(channel_l1, (regist_time, platform, channel_l1, channel_l2)) AS channel_l1,
         arg_min(channel_l2, (regist_time, platform, channel_l1, channel_l2)) AS channel_l2,
         CAST(date_trunc('month', min(regist_time)) AS DATE) AS month
  FROM reg0 GROUP BY 1
),
pl AS (
  SELECT DISTINCT line_id, trim(user_id) AS uid, CAST(date_trunc('month', paid_time) AS DATE) AS month, received_amount
  FROM order_lines WHERE status IN ('paid', 'refunded') AND is_test_user = 0 AND paid_time IS NOT NULL
),
pay AS (
  SELECT reg.uid, sum(CAST(pl.received_amount AS DECIMAL(18,2))) AS amt
  FROM reg JOIN pl ON pl.uid = reg.uid AND pl.month = reg.month GROUP BY 1
),
cells AS (
  SELECT reg.month, platform, channel_l1, channel_l2, count(*) AS registrations, count(pay.uid) AS payers,
         CAST(coalesce(sum(pay.amt), 0) AS DOUBLE) AS pay_amount
  FROM reg LEFT JOIN pay USING (uid) GROUP BY 1, 2, 3, 4
)"""

# Reference SQL: registration cohorts with same-month payers and next-month retention.
REGISTRATION_COHORTS_SQL = "WITH " + _REG_CELLS.strip() + """,
act AS (
  SELECT DISTINCT trim(user_id) AS uid,
         CAST(date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM activity_day WHERE trim(user_id) <> ''
),
ret AS (SELECT reg.month, platform, channel_l1, channel_l2, count(*) AS n FROM reg
        WHERE EXISTS (SELECT 1 FROM act WHERE act.uid = reg.uid AND act.month = reg.month + INTERVAL 1 MONTH)
        GROUP BY 1, 2, 3, 4)
SELECT c.month, c.platform, c.channel_l1, c.channel_l2, c.registrations, c.payers, c.pay_amount,
       coalesce(ret.n, 0) AS retained
FROM cells c LEFT JOIN ret ON ret.month = c.month AND ret.platform = c.platform
  AND ret.channel_l1 IS NOT DISTINCT FROM c.channel_l1 AND ret.channel_l2 IS NOT DISTINCT FROM c.channel_l2
"""

# Reference SQL: new-user LTV per month and platform.
NEW_USER_LTV_SQL = "WITH " + _REG_CELLS.strip() + """,
g AS (SELECT month, platform, sum(registrations) AS registrations, sum(payers) AS payers,
             CAST(sum(CAST(pay_amount AS DECIMAL(18,2))) AS DOUBLE) AS pay_amount FROM cells GROUP BY 1, 2)
SELECT month, platform, registrations, payers, pay_amount,
       CASE WHEN registrations <> 0 THEN payers / registrations END AS pay_rate,
       CASE WHEN registrations <> 0 THEN pay_amount / registrations END AS ltv,
       CASE WHEN payers <> 0 THEN pay_amount / payers END AS aov
FROM g
"""

_TRAFFIC = """,
tr AS (
  SELECT month, CASE WHEN channel_l1 IN ('organic', 'referral') THEN 'free' WHEN channel_l1 = 'paid_ads' THEN 'paid'
                     ELSE 'other' END AS traffic,
         sum(registrations) AS registrations, sum(payers) AS payers,
         CAST(sum(CAST(pay_amount AS DECIMAL(18,2))) AS DOUBLE) AS pay_amount
  FROM cells GROUP BY 1, 2
),
trm AS (SELECT tr.*, sum(registrations) OVER (PARTITION BY month) AS all_regs FROM tr)"""

# Reference SQL: free against paid acquisition.
TRAFFIC_MIX_SQL = "WITH " + _REG_CELLS.strip() + _TRAFFIC + """
SELECT month, traffic, registrations, registrations / all_regs AS share,
       CASE WHEN registrations <> 0 THEN payers / registrations END AS pay_rate,
       CASE WHEN registrations <> 0 THEN pay_amount / registrations END AS ltv,
       CASE WHEN payers <> 0 THEN pay_amount / payers END AS aov
FROM trm
"""

# Reference SQL: June 2026 LTV change split into mix and quality.
LTV_MIX_QUALITY_SQL = "WITH " + _REG_CELLS.strip() + _TRAFFIC + """,
sl AS (SELECT month, traffic, registrations / all_regs AS s, pay_amount / registrations AS l FROM trm),
types AS (SELECT DISTINCT traffic FROM sl WHERE month IN (DATE '2026-06-01', DATE '2025-06-01')),
j AS (
  SELECT t.traffic, coalesce(a.s, 0) AS s1, coalesce(a.l, 0) AS l1, coalesce(b.s, 0) AS s0, coalesce(b.l, 0) AS l0
  FROM types t LEFT JOIN sl a ON a.traffic = t.traffic AND a.month = DATE '2026-06-01'
  LEFT JOIN sl b ON b.traffic = t.traffic AND b.month = DATE '2025-06-01'
),
ov AS (SELECT month, CAST(sum(CAST(pay_amount AS DECIMAL(18,2))) AS DOUBLE) / sum(registrations) AS ltv
       FROM cells GROUP BY 1)
SELECT (SELECT ltv FROM ov WHERE month = DATE '2026-06-01') AS ltv_now,
       (SELECT ltv FROM ov WHERE month = DATE '2025-06-01') AS ltv_then,
       (SELECT ltv FROM ov WHERE month = DATE '2026-06-01') - (SELECT ltv FROM ov WHERE month = DATE '2025-06-01') AS change,
       sum((s1 - s0) * l0) AS mix_effect, sum(s1 * (l1 - l0)) AS quality_effect
FROM j
"""

_BEHAVIOR = """
act AS (
  SELECT DISTINCT trim(user_id) AS uid,
         CAST(date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM activity_day WHERE trim(user_id) <> ''
),
am AS (SELECT month, count(*) AS active_users FROM act GROUP BY 1),
b0 AS (SELECT DISTINCT * FROM behavior_day
       WHERE app_product = 'main_app' AND client_os IN ('android', 'ios', 'harmony') AND user_kind = 'consumer'
         AND is_test_user = 0 {role}),
b AS (
  SELECT b0.*, trim(user_id) AS uid,
         CAST(date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM b0 WHERE trim(user_id) <> ''
    AND EXISTS (SELECT 1 FROM act WHERE act.uid = trim(b0.user_id)
                AND act.month = CAST(date_trunc('month', strptime(CAST(b0.day AS VARCHAR), '%Y%m%d')) AS DATE))
)"""

# Reference SQL: monthly learning engagement.
LEARNING_ENGAGEMENT_SQL = "WITH " + _BEHAVIOR.format(role="AND role = 'student'").strip() + """,
ud AS (SELECT uid, month, day, max(is_learn_active) AS f, sum(learn_sessions) AS s, sum(learn_topics) AS t,
              sum(app_seconds) AS secs FROM b GROUP BY 1, 2, 3),
m AS (
  SELECT month, count(DISTINCT uid) FILTER (WHERE f = 1) AS learners,
         sum(s) FILTER (WHERE f = 1) AS sessions, sum(t) FILTER (WHERE f = 1) AS topics, sum(secs) AS secs
  FROM ud GROUP BY 1
)
SELECT am.month, am.active_users, coalesce(learners, 0) AS learners,
       coalesce(learners, 0) / am.active_users AS learning_rate,
       coalesce(sessions, 0) AS sessions, coalesce(topics, 0) AS topics, coalesce(secs, 0) / 3600.0 AS app_hours,
       CASE WHEN coalesce(learners, 0) <> 0 THEN coalesce(sessions, 0) / learners END AS sessions_per_learner
FROM am LEFT JOIN m USING (month)
"""

# Reference SQL: monthly video engagement.
VIDEO_ENGAGEMENT_SQL = "WITH " + _BEHAVIOR.format(role="").strip() + """,
ud AS (SELECT uid, month, day, max(is_valid_video) AS f, sum(video_starts) AS st, sum(video_completes) AS co,
              sum(attentive_views) AS av, sum(video_seconds) AS secs FROM b GROUP BY 1, 2, 3),
uu AS (SELECT uid, month, sum(st) AS st, sum(co) AS co, sum(av) AS av, sum(secs) AS secs FROM ud WHERE f = 1
       GROUP BY 1, 2),
m AS (SELECT month, count(*) AS viewers, sum(st) AS st, sum(co) AS co, sum(av) AS av, sum(secs) AS secs,
             count(*) FILTER (WHERE co > 0) AS completing FROM uu GROUP BY 1)
SELECT am.month, coalesce(viewers, 0) AS viewers, coalesce(viewers, 0) / am.active_users AS view_rate,
       coalesce(st, 0) AS starts, coalesce(co, 0) AS completes, coalesce(av, 0) AS attentive,
       coalesce(secs, 0) / 3600.0 AS video_hours,
       CASE WHEN coalesce(st, 0) <> 0 THEN co / st END AS completion_by_plays,
       CASE WHEN coalesce(viewers, 0) <> 0 THEN completing / viewers END AS completion_by_users,
       CASE WHEN coalesce(viewers, 0) <> 0 THEN st / viewers END AS starts_per_viewer,
       CASE WHEN coalesce(viewers, 0) <> 0 THEN secs / 3600.0 / viewers END AS hours_per_viewer
FROM am LEFT JOIN m USING (month)
"""

# Reference SQL: monthly practice engagement.
PRACTICE_ENGAGEMENT_SQL = "WITH " + _BEHAVIOR.format(role="").strip() + """,
ud AS (SELECT uid, month, day, sum(exercise_cnt) AS ec, sum(problem_cnt) AS pc FROM b GROUP BY 1, 2, 3),
r AS (SELECT month, count(DISTINCT uid) FILTER (WHERE ec > 0) AS exercisers,
             count(DISTINCT uid) FILTER (WHERE pc > 0) AS problem_users FROM ud GROUP BY 1),
s AS (SELECT month, sum(exercise_cnt) AS ex, sum(exercise_done) AS dn, sum(problem_cnt) AS pr,
             sum(problem_correct_rate * problem_cnt) FILTER (WHERE problem_correct_rate IS NOT NULL) AS corr,
             sum(problem_cnt) FILTER (WHERE problem_correct_rate IS NOT NULL) AS att,
             sum(practice_seconds) AS secs FROM b GROUP BY 1)
SELECT am.month, coalesce(exercisers, 0) AS exercisers, coalesce(problem_users, 0) AS problem_users,
       coalesce(exercisers, 0) / am.active_users AS exercise_rate,
       coalesce(problem_users, 0) / am.active_users AS problem_rate,
       coalesce(ex, 0) AS exercises, coalesce(dn, 0) AS exercises_done,
       CASE WHEN coalesce(ex, 0) <> 0 THEN dn / ex END AS completion, coalesce(pr, 0) AS problems,
       CASE WHEN coalesce(att, 0) <> 0 THEN corr / att END AS accuracy, coalesce(secs, 0) / 3600.0 AS practice_hours
FROM am LEFT JOIN r USING (month) LEFT JOIN s USING (month)
"""

# Reference SQL: August 2026 month-to-date pool and its month orders.
ACTIVE_POOL_ORDERS_SQL = """
WITH pool AS (SELECT DISTINCT trim(user_id) AS uid FROM activity_day
              WHERE trim(user_id) <> '' AND day BETWEEN 20260801 AND 20260810),
l AS (
  SELECT DISTINCT line_id, order_id, trim(user_id) AS uid, line_amount,
         CASE WHEN category_l1 IN ('bundle', 'family_pack') THEN 'bundle' ELSE 'other' END AS cls
  FROM order_lines WHERE paid_time >= TIMESTAMP '2026-08-01' AND paid_time < TIMESTAMP '2026-09-01'
    AND trim(user_id) IN (SELECT uid FROM pool)
),
x AS (SELECT cls, uid, order_id, line_amount FROM l UNION ALL SELECT 'all', uid, order_id, line_amount FROM l),
g AS (SELECT cls, count(DISTINCT uid) AS buyers, count(DISTINCT order_id) AS orders,
             CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM x GROUP BY 1),
c AS (SELECT * FROM (VALUES ('bundle'), ('other'), ('all')) v(cls)),
n AS (SELECT count(*) AS pool_users FROM pool)
SELECT c.cls AS product_class, n.pool_users, coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders,
       coalesce(revenue, 0) AS revenue,
       CASE WHEN n.pool_users <> 0 THEN coalesce(buyers, 0) / n.pool_users END AS conversion,
       CASE WHEN coalesce(buyers, 0) <> 0 THEN revenue / buyers END AS aov
FROM c CROSS JOIN n LEFT JOIN g ON g.cls = c.cls
"""

# Reference SQL: June 2026 plan against non-plan purchases.
PLAN_PRODUCT_MIX_SQL = """
WITH a AS (SELECT DISTINCT * FROM activity_day WHERE day BETWEEN 20260601 AND 20260630),
u AS (SELECT trim(user_id) AS uid, sum(CAST(plan_amount AS DECIMAL(18,2))) AS p,
             sum(CAST(nonplan_amount AS DECIMAL(18,2))) AS np FROM a WHERE trim(user_id) <> '' GROUP BY 1),
k AS (
  SELECT 'plan' AS kind, count(*) FILTER (WHERE p > 0) AS payers, sum(p) AS rev FROM u
  UNION ALL SELECT 'non_plan', count(*) FILTER (WHERE np > 0), sum(np) FROM u
),
n AS (SELECT count(*) AS active_users FROM u),
t AS (SELECT sum(rev) AS all_rev FROM k)
SELECT kind, active_users, payers, CAST(coalesce(rev, 0) AS DOUBLE) AS revenue,
       CASE WHEN active_users <> 0 THEN payers / active_users END AS pay_rate,
       CASE WHEN all_rev <> 0 THEN CAST(rev AS DOUBLE) / CAST(all_rev AS DOUBLE) END AS revenue_share
FROM k CROSS JOIN n CROSS JOIN t
"""
