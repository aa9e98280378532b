"""Business labels as column expressions: channel, stage, layer, product classes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Revenue attribution values that name a business channel; every other value has none.
CHANNEL_MAP = {"app": "app", "telesales": "sales"}

# Service teams whose ownership credits a line to a channel; app wins when both appear.
APP_SERVICE_TEAMS = ("app_service_a", "app_service_b")
SALES_SERVICE_TEAMS = ("tele_north", "tele_south", "tele_renewal")

# School stages from youngest to oldest, then the explicit unknown.
STAGES = ("lower_primary", "upper_primary", "middle", "high", "unknown")

# Layer labels with their accepted spellings.
LAYER_SYNONYMS = {
    "new": ("new", "new_user"),
    "old_unpaid": ("old_unpaid", "old_unpaid_user"),
    "renewal": ("renewal", "renewal_user"),
    "high_value": ("high_value",),
}
LAYERS = ("new", "old_unpaid", "renewal", "high_value", "unmapped")
# Priority when one user carries several layers in a window (first wins).
LAYER_PRIORITY = ("high_value", "new", "old_unpaid", "renewal", "unmapped")


def channel_of(col="channel_attr") -> Column:
    """'app' or 'sales' from a revenue attribution, else null."""
    c = _c(col)
    expr = None
    for raw, label in CHANNEL_MAP.items():
        expr = F.when(c == raw, label) if expr is None else expr.when(c == raw, label)
    return expr


def service_channel(col="team_names") -> Column:
    """Channel of the owning service team: app first, then sales, else null."""
    c = _c(col)
    has_app = F.arrays_overlap(c, F.array(*[F.lit(t) for t in APP_SERVICE_TEAMS]))
    has_sales = F.arrays_overlap(c, F.array(*[F.lit(t) for t in SALES_SERVICE_TEAMS]))
    return F.when(F.coalesce(has_app, F.lit(False)), "app").when(F.coalesce(has_sales, F.lit(False)), "sales")


def stage_of(col="grade_name") -> Column:
    """School stage from a grade label ('Grade 1'..'Grade 12', case and spaces ignored)."""
    g = F.lower(F.trim(_c(col)))

    def grades(lo, hi):
        return [f"grade {i}" for i in range(lo, hi + 1)]

    return (
        F.when(g.isin(*grades(1, 3)), "lower_primary")
        .when(g.isin(*grades(4, 6)), "upper_primary")
        .when(g.isin(*grades(7, 9)), "middle")
        .when(g.isin(*grades(10, 12)), "high")
        .otherwise("unknown")
    )


def stage_rank(stage_col) -> Column:
    """Youngest stage first (0), unknown last (4)."""
    s = _c(stage_col)
    expr = None
    for i, name in enumerate(STAGES):
        expr = F.when(s == name, i) if expr is None else expr.when(s == name, i)
    return expr.otherwise(len(STAGES) - 1)


def rank_stage(rank_col) -> Column:
    """Inverse of ``stage_rank``."""
    r = _c(rank_col)
    expr = None
    for i, name in enumerate(STAGES):
        expr = F.when(r == i, name) if expr is None else expr.when(r == i, name)
    return expr


def layer_of(col) -> Column:
    """User layer from a pay-status label, with synonyms; anything else is 'unmapped'."""
    c = _c(col)
    expr = None
    for layer, spellings in LAYER_SYNONYMS.items():
        expr = F.when(c.isin(*spellings), layer) if expr is None else expr.when(c.isin(*spellings), layer)
    return expr.otherwise("unmapped")


def layer_rank(layer_col) -> Column:
    s = _c(layer_col)
    expr = None
    for i, name in enumerate(LAYER_PRIORITY):
        expr = F.when(s == name, i) if expr is None else expr.when(s == name, i)
    return expr.otherwise(len(LAYER_PRIORITY) - 1)


def rank_layer(rank_col) -> Column:
    r = _c(rank_col)
    expr = None
    for i, name in enumerate(LAYER_PRIORITY):
        expr = F.when(r == i, name) if expr is None else expr.when(r == i, name)
    return expr


def high_value_child(tag_col, year: int | Column) -> Column:
    """High-value child layer from a strategy tag; 'graduating' uses the period's own year."""
    t = _c(tag_col)
    y = year if isinstance(year, Column) else F.lit(int(year))
    return (
        F.when(t == F.concat(F.lit("graduating_"), y.cast("string")), "graduating")
        .when(t == "legacy_member_renewable", "legacy_renewable")
        .when(t == "legacy_member_nonrenewable", "legacy_nonrenewable")
        .when(t == "other_bundle", "other_bundle")
    )


def is_bundle(col="category_l1") -> Column:
    return _c(col).isin("bundle", "family_pack")


def flow_class(list_price="list_price", category="category_l1") -> Column:
    """Exclusive purchase class, first match wins: p498, bundle, other."""
    p = _c(list_price)
    return F.when((p >= 498) & (p < 499), "p498").when(is_bundle(category), "bundle").otherwise("other")


# Overlapping product tags; a line can carry several or none.
PRODUCT_TAGS = ("bundle", "retail", "family", "early_series", "p198", "p498", "p1000_plus")


def product_tag_array(category_l1="category_l1", category_l2="category_l2", list_price="list_price") -> Column:
    """Array of the product tags a line carries."""
    c1, c2, p = _c(category_l1), _c(category_l2), _c(list_price)
    return F.array_compact(
        F.array(
            F.when(c1 == "bundle", "bundle"),
            F.when(c1 == "retail", "retail"),
            F.when(c1 == "family_pack", "family"),
            F.when(c2.endswith("/early_series"), "early_series"),
            F.when((p >= 198) & (p < 199), "p198"),
            F.when((p >= 498) & (p < 499), "p498"),
            F.when(p >= 1000, "p1000_plus"),
        )
    )


# Early-series product classes, first match wins: the single subjects, the three-subject pack, the full plan.
SINGLE_SUBJECTS = ("math", "chinese", "english")
THREE_SUBJECT_PACK = "math+chinese+english"
FULL_PLAN = "full_plan"


def series_class(subject="subject", category_l2="category_l2") -> Column:
    """Class of an early-series line: its single subject, 'three_subject_pack' or 'full_plan'; null otherwise."""
    subj, c2 = F.lower(F.trim(_c(subject))), _c(category_l2)
    early = c2.endswith("/early_series")
    return (
        F.when(early & subj.isin(*SINGLE_SUBJECTS), subj)
        .when(early & (subj == THREE_SUBJECT_PACK), F.lit("three_subject_pack"))
        .when(early & (subj == FULL_PLAN), F.lit("full_plan"))
    )


def traffic_type(col="channel_l1") -> Column:
    """Free, paid or other acquisition from the first channel label."""
    c = _c(col)
    return F.when(c.isin("organic", "referral"), "free").when(c == "paid_ads", "paid").otherwise("other")


@dataclass(frozen=True)
class ProductRule:
    """Which order lines belong to a product class, and on which days the rule holds.

    Conditions and days left unset hold for every line. ``price`` is a range of list prices without its upper end;
    ``since`` and ``until`` are the first and the last day.
    """

    product_class: str
    strategy_type: str | None = None
    category_l1: str | None = None
    price: tuple[float, float] | None = None
    since: dt.date | None = None
    until: dt.date | None = None

    def holds(self, day: Column) -> Column:
        checks = [F.col(name) == value for name in ("strategy_type", "category_l1")
                  if (value := getattr(self, name)) is not None]
        if self.price:
            checks += [F.col("list_price") >= self.price[0], F.col("list_price") < self.price[1]]
        checks += [day >= F.lit(self.since)] if self.since else []
        checks += [day <= F.lit(self.until)] if self.until else []
        return F.coalesce(reduce(lambda a, b: a & b, checks, F.lit(True)), F.lit(False))


# Products that lead in to a bundle. In 2025 a course listed at 198 was sold for that purpose.
LEAD_IN_RULES = (
    ProductRule("reservoir", strategy_type="reservoir"),
    ProductRule("p198", price=(198, 199), since=dt.date(2025, 1, 1), until=dt.date(2025, 12, 31)),
)


def product_class_on(day: Column, rules: tuple[ProductRule, ...]) -> Column:
    """Class of an order line by the first of ``rules`` that holds for it on its own ``day``; null if none does."""
    return F.coalesce(*[F.when(rule.holds(day), F.lit(rule.product_class)) for rule in rules])
