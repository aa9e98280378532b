"""Column expressions shared by the analyses: ids, labels, dates and ratios.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from cohortica.functions.dates import day_of, day_int_to_date, month_of, ts_in_window, day_in_window
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import (
    channel_of,
    flow_class,
    high_value_child,
    layer_of,
    product_tag_array,
    service_channel,
    stage_of,
    stage_rank,
    traffic_type,
    LAYER_PRIORITY,
    STAGES,
)
from cohortica.functions.ratios import div_or_null, div_or_zero, finite_or_null, money_sum

__all__ = [
    "clean_id",
    "channel_of",
    "service_channel",
    "stage_of",
    "stage_rank",
    "layer_of",
    "high_value_child",
    "flow_class",
    "product_tag_array",
    "traffic_type",
    "LAYER_PRIORITY",
    "STAGES",
    "div_or_null",
    "div_or_zero",
    "finite_or_null",
    "money_sum",
    "day_of",
    "day_int_to_date",
    "month_of",
    "ts_in_window",
    "day_in_window",
]
