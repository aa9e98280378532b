"""The metric dictionary of the review modules: definition, formula, sources and dimensions of each metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortica.plans.quality.review_checks import CATALOG_METRICS, FORMULAS
from cohortica.plans.review.pack import METRIC_VERSION, MODULES

# What each metric means, in the review's own words.
METRIC_DEFINITIONS = {
    "revenue": "Sum of line amounts of valid orders",
    "orders": "Distinct valid orders",
    "buyers": "Distinct users with a valid order",
    "service_revenue": "Line amounts credited to the channel's own service teams",
    "business_revenue": "Revenue of the channel by attribution",
    "non_service_revenue": "Business revenue minus service revenue; may be negative",
    "target": "Revenue target of the campaign",
    "achieved": "Current total revenue of the campaign",
    "attainment": "Achieved revenue over the target",
    "gap": "Target minus achieved revenue",
    "time_progress": "Elapsed campaign days over all campaign days, clamped to [0, 1]",
    "progress_gap": "Attainment minus time progress",
    "active_users": "Distinct users with activity in the period and channel",
    "payers": "Active users whose paid amount is above zero",
    "paid_amount": "Paid amount of the activity rows of app and sales",
    "conversion": "Paying or buying users over the users of the audience",
    "aov": "Money over paying or buying users",
    "arpu": "Money over the users of the audience",
    "active_share": "Active users over the channel's active users",
    "payer_share": "Payers over the channel's payers",
    "amount_share": "Paid amount over the channel's paid amount",
    "bundle_buyers": "Users with a bundle order",
    "bundle_orders": "Distinct bundle orders",
    "bundle_revenue": "Line amounts of bundle orders",
    "bundle_conversion": "Bundle buyers over active users",
    "bundle_aov": "Bundle revenue over bundle buyers",
    "bundle_arpu": "Bundle revenue over active users",
    "bundle_rate": "Bundle buyers over pool users",
    "active_buyers": "Buyers who were active in the channel",
    "order_share": "Orders of the product over all orders of the audience cell",
    "buyer_share": "Buyers of the product over all buyers of the audience cell",
    "revenue_share": "Revenue over the revenue of the comparison base",
    "source_users": "Users with a source order in the source window",
    "source_orders": "Distinct source orders",
    "source_amount": "Line amounts of source orders",
    "tail_users": "Source users with a later valid campaign order",
    "tail_orders": "Distinct tail orders",
    "tail_revenue": "Line amounts of tail orders",
    "tail_rate": "Tail users over source users",
    "tail_revenue_share": "Tail revenue over the revenue of all channels",
    "unconverted_users": "Source users without a tail order",
    "converted_users": "Source users with any later valid campaign order",
    "converted_revenue": "Line amounts of conversion orders",
    "conversion_rate": "Converted users over source users",
    "upgraded_users": "Source users with a later bundle order",
    "upgrade_revenue": "Line amounts of upgrade orders",
    "upgrade_rate": "Upgraded users over source users",
    "active_source_users": "Source users with activity in the campaign",
    "inactive_source_users": "Source users without activity in the campaign",
    "active_upgraded_users": "Active source users with a later bundle order",
    "inactive_upgraded_users": "Inactive source users with a later bundle order",
    "active_upgrade_rate": "Upgraded users over source users, of the active ones",
    "inactive_upgrade_rate": "Upgraded users over source users, of the inactive ones",
    "converted_orders": "Distinct later orders of converted cohort users",
    "p498_users": "Cohort users with a later order listed at 498",
    "bundle_users": "Cohort users with a later bundle order (upgrades)",
    "other_users": "Cohort users with a later order of another class",
    "p498_revenue": "Line amounts of later orders listed at 498",
    "other_revenue": "Line amounts of later orders of another class",
    "pool_users": "Users of the high-value pool",
    "claimed_users": "Active users with a claimed lead in the period",
    "called_users": "Claimed users called on or after the claim day",
    "connected_users": "Called users with a valid connection",
    "not_connected_users": "Called users never validly connected",
    "claim_rate": "Claimed users over active users",
    "connect_rate": "Connected users over called users",
    "claim_buyers": "Claimed users buying on or after the claim day",
    "claim_buy_rate": "Claim buyers over claimed users",
    "claim_revenue": "Revenue after the claim day",
    "claim_aov": "Claim revenue over claim buyers",
    "claim_arpu": "Claim revenue over claimed users",
    "claim_orders": "Distinct orders after the claim day",
    "connect_buyers": "Connected users buying after the first connection",
    "connect_buy_rate": "Connect buyers over connected users",
    "connect_revenue": "Revenue after the first connection",
    "connect_aov": "Connect revenue over connect buyers",
    "connect_arpu": "Connect revenue over connected users",
    "call_buyers": "Never-connected users buying after the first call",
    "call_buy_rate": "Call buyers over never-connected users",
    "call_revenue": "Revenue after the first call of never-connected users",
    "call_aov": "Call revenue over call buyers",
    "call_arpu": "Call revenue over never-connected users",
    "messenger_added_users": "Users added on the messenger (no source table yet)",
    "messenger_add_rate": "Messenger-added users over active users (no source table yet)",
}


def metric_dictionary(spark: SparkSession) -> DataFrame:
    """One row per module and metric with definition, version, formula, sorted sources and dimensions."""
    formulas = {(m, r): f"{n} / {d}" for m, r, n, d in FORMULAS}
    rows = []
    for module, metrics in CATALOG_METRICS.items():
        mod = MODULES[module]
        for metric in metrics:
            rows.append((module, metric, METRIC_DEFINITIONS[metric], METRIC_VERSION, formulas.get((module, metric)),
                         sorted(mod.sources), sorted(["channel", *mod.dims])))
    return spark.createDataFrame(rows, "module string, metric string, definition string, version string, "
                                       "formula string, sources array<string>, dimensions array<string>")
