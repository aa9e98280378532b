"""Trees deeper than the given organisation, and with loops. All units and orders are made up."""

import datetime as dt

import pytest

from cohortica.operators.trees import ancestors
from cohortica.plans.funnels import org_tree_revenue
from cohortica.plans.reconciliation import department_of_units

UNITS = "unit_id bigint, parent_id bigint, level string, name string"
ORDERS = ("order_id string, user_id string, status string, pay_time timestamp_ntz, amount double, is_test boolean, "
          "team_id bigint, worker_id bigint, in_salary int")


def test_ancestors_of_a_long_chain_and_a_loop(spark):
    nodes = [(i, i - 1) for i in range(1, 41)] + [(0, None), (50, 51), (51, 52), (52, 50), (53, 50), (60, 99), (None, 0)]
    found = {(r.node, r.ancestor): r.steps for r in ancestors(
        spark.createDataFrame(nodes, "node bigint, parent bigint"), "node", "parent").collect()}
    want = {(i, j): i - j for i in range(41) for j in range(i)}
    want |= {(50 + i, 50 + j): (j - i) % 3 or 3 for i in range(3) for j in range(3)}
    want |= {(53, 50): 1, (53, 51): 2, (53, 52): 3}
    assert found == want


def test_a_deep_team_finds_the_nearest_department(spark):
    units = [(1, None, "workplace", "w"), (2, 1, "department", " outer "), (3, 2, "department", "inner"),
             *((i, i - 1, "team", "t") for i in range(4, 11)), (20, 1, "team", "t")]
    found = {r.team_id: (r.department_id, r.department) for r in department_of_units(
        spark.createDataFrame(units, UNITS)).collect()}
    assert found == {2: (2, "outer"), **{i: (3, "inner") for i in range(3, 11)}}
    with pytest.raises(ValueError, match=r"\[30, 31\]"):
        department_of_units(spark.createDataFrame([*units, (30, 31, "team", "a"), (31, 30, "team", "b")], UNITS))


def test_revenue_of_areas_with_a_loop(spark):
    units = [(1, None, "workplace", "w "), *((i, i - 1, "team", "t") for i in range(2, 9)), (30, 31, "team", "a"),
             (31, 30, "team", "b"), (32, 31, "team", "c")]
    orders = [(f"o{n}", user, "paid", dt.datetime(2026, 7, 2), amount, False, team, 5, 1) for n, (user, amount, team) in
              enumerate([("a", 10.0, 8), ("a ", 5.0, 1), ("b", 1.0, 4), (None, 2.0, 30), ("c", 4.0, 32), ("c", 8.0, 99)])]
    found = {r.unit_id: tuple(r)[2:] for r in org_tree_revenue(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(units, UNITS)).collect()}
    assert found[1] == ("w", 7, 5.0, 16.0, 3, 2, False) and found[4] == ("t", 4, 1.0, 11.0, 2, 2, False)
    assert found[30] == ("a", 2, 2.0, 6.0, 2, 1, True) and found[31] == ("b", 2, 0.0, 6.0, 2, 1, True)
    assert found[32] == ("c", 0, 4.0, 4.0, 1, 1, False) and found[8] == ("t", 0, 10.0, 10.0, 1, 1, False)
