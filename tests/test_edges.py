"""Bodies that are almost arrays, dates that almost parse, and runs without data or stored tables."""

import os

from pyspark.sql import functions as F

from landfall import jobs
from landfall.functions.dates import parse_timestamp
from landfall.functions.json import parse_array
from landfall.sources.tables import read_table


def test_only_one_whole_array_is_an_array(spark):
    sizes = {"[]": 0, '[{"a":1}, null]': 2, " [1]\n": 1, "[[1],[]]": 2}
    others = ['[{"a":1}] [{"a":2}]', "[1] junk]", '[1],"x":[2]', "[1],[2]", "[],[]", "[1]]", "[1", '{"a":1}', "null", "", None]
    rows = spark.createDataFrame([(b,) for b in [*sizes, *others]], "body string")
    found = {r[0]: r[1] for r in rows.select("body", F.size(parse_array(F.col("body")))).collect()}
    assert found == {**sizes, **{b: found[None] for b in others}} and found[None] in (None, -1)


def test_body_larger_than_a_variant(spark):
    record = F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 100_000), F.lit('"}'))
    body = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 1400), ","), F.lit("]"))
    assert spark.range(1).select(F.size(parse_array(body))).first()[0] == 1400


def test_date_with_a_line_end_is_no_date(spark):
    rows = spark.createDataFrame([("2026-01-02T03:04:56Z\n",), ("2026-01-02T03:04:56Z",)], "d string")
    assert [r[0] is None for r in rows.select(parse_timestamp(F.col("d"))).collect()] == [True, False]


def test_first_run_and_empty_landing(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("responses", "accounts", "polls"):
        table = read_table(spark, source, name)
        (table.limit(0) if name == "responses" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.ingest_transactions, jobs.ingest_contracts, jobs.ingest_contract_items):
        assert job(spark, str(tmp_path)).count() == 0


def test_first_run_equals_ingest_without_stored_tables(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("responses", "accounts"):
        read_table(spark, source, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    built = jobs.rebuild_tables(spark, str(tmp_path), str(tmp_path / "out"))
    for table, key, job in (("market_transactions", "transaction_id", jobs.ingest_transactions),
                            ("contract_items", "record_id", jobs.ingest_contract_items)):
        want = sorted(r[0] for r in job(spark, str(tmp_path)).select(key).collect())
        assert want and sorted(r[0] for r in built.filter(F.col("table") == table).select("record_key").collect()) == want
    assert not list((tmp_path / "out" / "_staging").glob("landfall-stage-*"))


def test_request_batches_are_open_and_in_page_order(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    got = jobs.item_request_batches(spark, source).collect()
    asked = {tuple(r)[:4] for r in jobs.item_requests(spark, source).select("poll_id", "character_id", "account_no", "contract_id").collect()}
    answered = {tuple(r) for r in read_table(spark, source, "responses").filter(
        "endpoint = 'contract_items' and not (http_status <=> 420)").select("poll_id", "character_id", "contract_id").collect()}
    assert {(r["poll_id"], r["character_id"], r["account_no"], r["contract_id"]) for r in got} == {
        a for a in asked if (a[0], a[1], a[3]) not in answered}
    batches = {}
    for r in got:
        batches.setdefault((r["poll_id"], r["character_id"]), []).append(r["send_no"])
    assert all(sorted(b) == list(range(1, len(b) + 1)) for b in batches.values())


def test_label_jobs_shuffle_no_body(spark, data_dir):
    plan = jobs.feed_status(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    kept = [line for line in plan.splitlines() if "HashAggregate" in line or "SortAggregate" in line]
    assert kept and not any("first(body" in line or "first(elements" in line for line in kept)
