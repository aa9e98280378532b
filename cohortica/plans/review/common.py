"""Shared building blocks of the review modules: period labels, channel audiences and valid lines.

Everything is keyed by (period, uid) or (period, uid, channel), so each module
joins per-user facts on the user key and aggregates once, with grouping sets
for its dimension cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortica.config import CampaignRequest
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import (
    LAYERS,
    high_value_child,
    layer_of,
    layer_rank,
    rank_layer,
    rank_stage,
    stage_of,
    stage_rank,
)
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.operators.periods import tag_periods

CHANNELS = ("app", "sales", "total")
LINE_COLUMNS = ("line_id", "order_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price",
                "is_test_user", "category_l1", "category_l2", "team_names")
HIGH_VALUE = "high_value"
# The child layers a high-value user is also counted under.
HIGH_VALUE_CHILDREN = ("graduating", "legacy_renewable", "legacy_nonrenewable", "other_bundle")
# Every layer a segment row can carry: the parents, then the high-value children.
ALL_LAYERS = (*LAYERS, *HIGH_VALUE_CHILDREN)


def is_prepared(rows: DataFrame) -> bool:
    """Whether ``rows`` come from :func:`prepared_lines` or :func:`prepared_activity`."""
    return {"period", "uid"} <= set(rows.columns)


def _by_user(rows: DataFrame) -> DataFrame:
    """Deal rows out by period and user. While they are cached, work per user needs no further shuffle of them."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "period", "uid")


def prepared_lines(lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Valid lines of both periods, each once, with ``period``, ``uid`` and ``channel`` (null when unattributed).

    All review modules take these in place of the order lines, so that one shuffle serves them all.
    """
    rows = tag_periods(lines.select(*LINE_COLUMNS), "paid_time", req.period_windows())
    rows = valid_lines(rows, channel_filter=False).drop("user_id", "channel_attr", "is_test_user")
    return distinct_lines(_by_user(rows)).drop("line_id").sortWithinPartitions("period", "uid")


def prepared_activity(activity: DataFrame, req: CampaignRequest) -> DataFrame:
    """The result of :func:`period_users`, which review modules take in place of the activity rows."""
    # The hash of the whole row keeps rows apart that differ in other columns only.
    whole_row = F.xxhash64(*activity.columns, *[F.isnull(c) for c in activity.columns]).alias("row_hash")
    rows = tag_periods(activity.select("*", whole_row), "day", req.period_windows(), kind="day")
    rows = rows.withColumn("uid", clean_id("user_id")).where(F.col("uid").isNotNull())
    return _labelled_users(_by_user(_user_facts(rows, "row_hash")).dropDuplicates(), req)


def period_rows(activity: DataFrame, req: CampaignRequest, cols: list[str]) -> DataFrame:
    """Activity rows of both periods with ``period``, ``uid`` and, when ``channel_attr`` is asked for, ``channel``.

    Exact repeated rows count once: the distinct runs over every column before
    the projection, so two rows that differ only in an unselected column both stay.
    """
    rows = tag_periods(activity, "day", req.period_windows(), kind="day").dropDuplicates()
    rows = rows.select("period", "day", "user_id", *cols).withColumn("uid", clean_id("user_id")).where(
        F.col("uid").isNotNull())
    return rows.withColumn("channel", _channel()) if "channel_attr" in cols else rows


def _channel() -> Column:
    return F.when(F.col("channel_attr") == "app", "app").when(F.col("channel_attr") == "telesales", "sales")


ACTIVITY_FACTS = ["channel_attr", "paid_amount", "grade_name", "pay_status_day", "strategy_tag_month"]


def _user_facts(rows: DataFrame, *more: str) -> DataFrame:
    """What the audience and the labels derive from, per activity row: channel, money, label ranks and known tag."""
    return rows.select(
        "period", "uid", *more, _channel().alias("channel"), "paid_amount",
        stage_rank(stage_of("grade_name")).alias("_s"), layer_rank(layer_of("pay_status_day")).alias("_l"),
        F.when(F.trim("strategy_tag_month") != "", F.col("strategy_tag_month")).alias("_tag"))


def period_labels(activity: DataFrame, req: CampaignRequest) -> DataFrame:
    """(period, uid, stage, layer, child): youngest known stage, layer by priority, high-value child tag."""
    return period_users(activity, req).drop("audience")


def period_users(activity: DataFrame, req: CampaignRequest) -> DataFrame:
    """The labels of each period and user, with ``audience``: the channels they were active in, and their money there.

    Everyone is in the 'total', whose money comes from app and sales rows only.
    """
    return activity if is_prepared(activity) else _labelled_users(
        _user_facts(period_rows(activity, req, ACTIVITY_FACTS)), req)


def _labelled_users(facts: DataFrame, req: CampaignRequest) -> DataFrame:
    def amount(there: Column) -> Column:
        return F.sum(F.when(there, F.col("paid_amount").cast("decimal(18,2)"))).cast("decimal(38,2)")

    def part(channel: str) -> Column:
        there = F.col("channel") == channel
        return F.when(F.count_if(there) > 0, F.struct(F.lit(channel).alias("channel"), amount(there).alias("amt")))

    money = F.coalesce(amount(F.col("channel").isNotNull()), F.lit(0)).cast("decimal(38,2)")
    total = F.struct(F.lit("total").alias("channel"), money.alias("amt"))
    users = facts.groupBy("period", "uid").agg(
        F.min("_s").alias("_s"), F.min("_l").alias("_l"), F.max("_tag").alias("_tag"),
        F.array_compact(F.array(part("app"), part("sales"), total)).alias("audience"))
    year = F.when(F.col("period") == "current", F.lit(req.current.start.year)).otherwise(
        F.lit(req.last_year.start.year))
    layer = rank_layer("_l")
    return users.select(
        "period", "uid", rank_stage("_s").alias("stage"), layer.alias("layer"),
        F.when(layer == HIGH_VALUE, high_value_child("_tag", year)).alias("child"), "audience",
    )


def labelled_audience(users: DataFrame) -> DataFrame:
    """One row per period, user and channel of :func:`period_users`, with ``amt`` and the labels."""
    return users.select("period", "uid", "stage", "layer", "child", F.inline("audience"))


def period_lines(lines: DataFrame, req: CampaignRequest, extra: list[str]) -> DataFrame:
    """Valid lines of both campaign periods with ``period``, ``uid`` and ``channel``, each line once."""
    if is_prepared(lines):
        return lines.where(F.col("channel").isNotNull())
    cols = ["line_id", "order_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price",
            "is_test_user", *extra]
    df = tag_periods(lines.select(*dict.fromkeys(cols)), "paid_time", req.period_windows())
    return distinct_lines(valid_lines(df))


def with_total_channel(df: DataFrame) -> DataFrame:
    """Each row once under its own channel and once under 'total'."""
    return df.withColumn("channel", F.explode(F.array(F.col("channel"), F.lit("total"))))


def expand_layers(df: DataFrame) -> DataFrame:
    """A high-value user once under 'high_value' and once under its child layer (``is_child`` marks the copy)."""
    copies = F.array(
        F.struct(F.col("layer").alias("layer"), F.lit(False).alias("is_child")),
        F.struct(F.col("child").alias("layer"), F.lit(True).alias("is_child")),
    )
    kept = F.filter(copies, lambda s: s["layer"].isNotNull())
    out = df.withColumn("_l", F.explode(kept))
    return out.withColumn("layer", F.col("_l.layer")).withColumn("is_child", F.col("_l.is_child")).drop("_l")


def add_up_labelled(users: DataFrame, sets: list[list[str]], measures: list[Column], extra: tuple = ()) -> DataFrame:
    """``measures`` (counts and sums) of ``users`` per grouping set, high-value users also under their child layer.

    ``users`` are first added up per channel, label combination and ``extra`` column. The child copies and the grouping
    sets then multiply those few rows, not the users. ``_gl`` and ``_gs`` are 1 where layer and stage are summed over.
    """
    cells = users.groupBy("period", "channel", "layer", "child", "stage", *extra).agg(*measures)
    names = cells.columns[5 + len(extra):]
    g = expand_layers(cells).groupingSets(sets, "period", "channel", "layer", "stage", *extra, "is_child").agg(
        *[F.sum(name).alias(name) for name in names], F.grouping("layer").alias("_gl"), F.grouping("stage").alias("_gs"))
    return g.where(~((F.col("_gl") == 1) & F.col("is_child")))


def cell_key(cols: list[str]) -> Column:
    """One string per grid cell, nulls as empty, so cells join without null-safe predicates."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def densify_cells(df: DataFrame, cells: list[tuple], keys: list[str], zero_cols: list[str]) -> DataFrame:
    """Every cell of a fixed label grid, with the aggregate's values where it has them and 0 counts elsewhere.

    ``cells`` lists the label combinations (a domain of labels, never data), so
    the grid is small and the left join from it keeps empty cells visible.
    """
    spark = df.sparkSession
    grid = spark.createDataFrame(cells, ", ".join(f"{k} string" for k in keys))
    facts = df.withColumn("_cell", cell_key(keys)).drop(*keys)
    out = grid.withColumn("_cell", cell_key(keys)).join(facts, "_cell", "left").drop("_cell")
    return out.fillna(0, subset=zero_cols)
