import pytest

from cohortica.plans import labels
from cohortica.sources import order_lines as ol
from cohortica.sources import profiling
from tests.compare import assert_same_rows

CASES = [
    (ol.load_order_lines_job, ol.LOAD_ORDER_LINES_SQL),
    (ol.upsert_order_lines_job, ol.UPSERT_ORDER_LINES_SQL),
    (ol.dedupe_calls_job, ol.DEDUPE_CALLS_SQL),
    (profiling.profile_sources_job, profiling.PROFILE_SOURCES_SQL),
    (profiling.enumerate_values_job, profiling.ENUMERATE_VALUES_SQL),
    (profiling.line_key_check_job, profiling.LINE_KEY_CHECK_SQL),
    (profiling.source_freshness_job, profiling.SOURCE_FRESHNESS_SQL),
    (labels.product_tags_job, labels.PRODUCT_TAGS_SQL),
    (labels.user_priority_labels_job, labels.USER_PRIORITY_LABELS_SQL),
    (labels.last_order_before_job, labels.LAST_ORDER_BEFORE_SQL),
    (labels.best_strategy_tag_job, labels.BEST_STRATEGY_TAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    df = job(spark, root)
    assert_same_rows(df, duck, sql)


def _lines(spark, rows):
    """Made-up order lines: (line_id, status, loaded_at)."""
    import datetime as dt

    return spark.createDataFrame(
        [(i, f"o{i}", "u1", status, 10.0, dt.datetime(2026, 7, 1), loaded) for i, status, loaded in rows],
        "line_id bigint, order_id string, user_id string, status string, line_amount double, paid_time timestamp_ntz, "
        "loaded_at timestamp_ntz")


def test_upserts_keep_every_line(spark, tmp_path):
    import datetime as dt
    import os

    target = str(tmp_path / "target")
    first = _lines(spark, [(1, "paid", dt.datetime(2026, 7, 2)), (1, "refunded", dt.datetime(2026, 8, 3)),
                           (2, "paid", dt.datetime(2026, 7, 6))])

    def merged(lines):
        return {r.line_id: r.status for r in ol.upsert_batches(lines, target).collect()}

    assert merged(first) == merged(first) == {1: "refunded", 2: "paid"}
    # a later day of a month already merged, and a newer month
    assert merged(_lines(spark, [(3, "paid", dt.datetime(2026, 8, 20))])) == {1: "refunded", 2: "paid", 3: "paid"}
    newer = _lines(spark, [(2, "refunded", dt.datetime(2026, 9, 1)), (4, "paid", dt.datetime(2026, 9, 1))])
    # a call that was stopped before it had written anything of use
    os.makedirs(f"{target}/saved/version=stopped/_temporary/0")
    assert merged(newer) == {1: "refunded", 2: "refunded", 3: "paid", 4: "paid"}
    older = _lines(spark, [(2, "paid", dt.datetime(2026, 7, 6)), (None, "paid", dt.datetime(2026, 7, 6))])
    assert merged(older) == {1: "refunded", 2: "refunded", 3: "paid", 4: "paid", None: "paid"}
    assert len(merged(older.limit(0))) == 5


def test_upserts_replace_only_the_id_ranges_they_touch(spark, tmp_path):
    import datetime as dt
    import os

    target = str(tmp_path / "target")
    day = dt.datetime(2026, 7, 2)

    def files(id_range):
        return {name for path, _, names in os.walk(target) if path.endswith(f"id_range={id_range}") for name in names}

    ol.upsert_batches(_lines(spark, [(i, "paid", day) for i in range(30)]), target, ids_per_range=10)
    before = [files(k) for k in range(4)]
    table = ol.upsert_batches(_lines(spark, [(12, "refunded", dt.datetime(2026, 7, 3)), (31, "paid", day)]), target,
                              ids_per_range=10)
    after = [files(k) for k in range(4)]
    assert after[0] == before[0] and after[2] == before[2] and after[1] > before[1] and after[3] and not before[3]
    assert {r.line_id: r.status for r in table.collect()} == {
        i: "refunded" if i == 12 else "paid" for i in [*range(30), 31]}


def test_copies_that_differ_by_a_microsecond_conflict(spark):
    import datetime as dt

    lines = _lines(spark, [(1, "paid", dt.datetime(2026, 7, 2)), (1, "paid", dt.datetime(2026, 7, 2, 0, 0, 0, 1)),
                           (2, "paid", dt.datetime(2026, 7, 2)), (2, "paid", dt.datetime(2026, 7, 2))])
    found = {r.line_id: r.kind for r in profiling.key_check(lines, "line_id").collect()}
    assert found == {1: "conflict", 2: "duplicate"}


def test_ids_lose_all_white_space_around_them(spark):
    from cohortica.functions.ids import clean_id

    rows = spark.createDataFrame([("\tab \r\n",), (" \t",)], "user_id string").select(clean_id().alias("id")).collect()
    assert [r.id for r in rows] == ["ab", None]


def test_read_back_compares_whole_numbers_exactly(spark):
    from cohortica.sources.export import verify_readback

    a = spark.createDataFrame([(1, 5_000_000_000, 1.0)], "k int, n bigint, x double")
    b = spark.createDataFrame([(1, 5_000_000_001, 1.0)], "k int, n bigint, x double")
    assert {r.check_id: r.status for r in verify_readback(a, b, ["k"]).collect()}["values"] == "failed"
