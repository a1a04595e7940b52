"""The three merge rules against a sequential dict model, on random small tables with NULLs and repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.operators.merge import insert_missing, upsert_columns, upsert_last

SCHEMA = "k long, a string, b long, c string"
INCOMING = "k long, a string, b long, c string, poll_id long, account_no long, request_no int, pos int"
COLUMNS = ["k", "a", "b", "c"]

value = st.one_of(st.none(), st.sampled_from(["x", "y", "z", ""]))
number = st.one_of(st.none(), st.integers(-3, 3))
stored_rows = st.lists(st.tuples(st.integers(0, 6), value, number, value), max_size=6).map(
    lambda rows: list({r[0]: r for r in rows}.values()))
incoming_rows = st.lists(
    st.tuples(st.integers(0, 8), value, number, value, st.integers(1, 3), st.integers(1, 2), st.integers(1, 3),
              st.integers(0, 4)), max_size=14,
).map(lambda rows: list({r[4:]: r for r in rows}.values()))


def seq_model(stored, incoming, rule):
    table = {r[0]: list(r) for r in stored}
    for r in sorted(incoming, key=lambda r: r[4:]):
        k = r[0]
        if rule == "last" or k not in table:
            if rule != "first" or k not in table:
                table[k] = list(r[:4])
        elif rule == "state":
            table[k][1] = r[1]  # column a is the state column
    return sorted(tuple(v) for v in table.values())


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(stored_rows, incoming_rows)
def test_rules_match_sequential_model(spark, stored, incoming):
    s = spark.createDataFrame(stored, SCHEMA)
    i = spark.createDataFrame(incoming, INCOMING)
    assert rows(upsert_last(s, i, "k", COLUMNS)) == seq_model(stored, incoming, "last")
    assert rows(upsert_columns(s, i, "k", COLUMNS, ["a"])) == seq_model(stored, incoming, "state")
    assert rows(insert_missing(s, i, "k", COLUMNS)) == seq_model(stored, incoming, "first")


@SETTINGS
@given(stored_rows, incoming_rows)
def test_replay_changes_nothing(spark, stored, incoming):
    s = spark.createDataFrame(stored, SCHEMA)
    i = spark.createDataFrame(incoming, INCOMING)
    for merge in (lambda t: upsert_last(t, i, "k", COLUMNS), lambda t: upsert_columns(t, i, "k", COLUMNS, ["a"]),
                  lambda t: insert_missing(t, i, "k", COLUMNS)):
        once = merge(s)
        assert rows(merge(once)) == rows(once)
