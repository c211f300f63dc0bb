"""What is stored comes back unchanged, and unusable rows keep what made them so."""

from __future__ import annotations

import os

from tests.compare import assert_same_rows
from tests.tables import table
from tracelens import jobs
from tracelens.operators.sequence import event_gaps
from tracelens.plans import resources
from tracelens.sources import export_preview
from tracelens.sources.ingest import UNKNOWN_TYPE, ingest_trace_2011, ingest_trace_2019, store_tables
from tracelens.sources.readers import load_table, read_table
from tracelens.sources.schemas import TRACE_2019, schema_of
from tracelens.sources.sinks import latest_version, new_version, read_csv, write_csv

# Made-up texts that a CSV file can easily damage.
AWKWARD = [" padded ", 'a "quoted" word', "back\\slash", "two\nlines", "comma, comma", "\\\"", None]


def test_text_survives_the_csv_sink_and_the_preview(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(AWKWARD)), "id int, name string")
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema, line_breaks=True).collect(), df.collect())
    assert_same_rows(export_preview(df, str(tmp_path / "preview")).collect(), df.collect())


def test_unfinished_versions_are_passed_over(spark, tmp_path):
    folder = str(tmp_path / "table")
    done = new_version(folder)
    spark.range(2).write.parquet(done)
    os.makedirs(new_version(folder))
    assert latest_version(spark, folder) == done


def test_rejected_events_keep_their_type_and_empty_tables_count_as_zero(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for name in TRACE_2019:
        rows = spark.createDataFrame([], schema_of(name))
        if name == "instance_events":
            # Made-up events, one with a type nobody knows.
            rows = table(spark, name, ["time", "type", "collection_id", "instance_index"],
                         [(1, "6", 1, 0), (2, "BOGUS", 1, 0)])
        rows.write.parquet(f"{source}/{name}.parquet")
    counts = {r.table_name: tuple(r)[1:] for r in ingest_trace_2019(spark, source, out, "parquet").collect()}
    assert counts.pop("instance_events") == (2, 1, 1) and set(counts.values()) == {(0, 0, 0)}
    rejected = spark.read.parquet(f"{out}/instance_events").where("status = 'rejected'")
    assert [r[UNKNOWN_TYPE] for r in rejected.collect()] == ["BOGUS"]


def test_eviction_share_by_peak(spark):
    usage = table(spark, "task_usage", ["start_time", "end_time", "job_id", "task_index", "machine_id", "max_memory",
                                        "max_cpu_rate"],
                  [(0, 1, 1, 0, 7, 0.005, 0.125), (1, 2, 1, 0, 7, 0.255, 0.005), (0, 1, 1, 1, 7, 0.005, 0.125),
                   (0, 1, 2, 0, 8, 0.005, None)])
    events = table(spark, "task_events", ["time", "job_id", "task_index", "machine_id", "event_type", "priority"],
                   [(5, 1, 0, 7, 2, 0), (6, 1, 0, 7, 2, 0), (6, 1, 1, 8, 2, 0), (7, 1, 1, None, 2, 0)])
    assert_same_rows(resources.eviction_share_by_peak(events, usage).collect(), [
        ("cpu", 12, 2, 1, 0.5), ("memory", 0, 1, 0, 0.0), ("memory", 25, 1, 1, 1.0)])


def test_event_gaps(spark):
    rows = spark.createDataFrame([("a", 5), ("a", 9), ("a", 9), ("b", 1)], "k string, t long")
    assert_same_rows([(r.k, r.t, r.prev_time, r.gap) for r in event_gaps(rows, ["k"], ["t"], "t").collect()],
                     [("a", 5, None, None), ("a", 9, 5, 4), ("a", 9, 9, 0), ("b", 1, None, None)])


def test_batch_report_covers_every_older_trace_question(spark):
    assert {"constraint_eligible_machines", "eviction_risk_model", "mandatory_field_nulls"} <= set(
        jobs.OLDER_TRACE_ANALYSES)


def test_each_table_comes_from_its_newest_complete_version(spark, tmp_path):
    folder = str(tmp_path / "trace")
    events = table(spark, "machine_events", ["time", "machine_id", "event_type"], [(1, 1, 0)])
    newer = table(spark, "machine_events_2019", ["time", "machine_id", "type"], [(1, 1, 1), (2, 1, 2)])
    store_tables({"machine_events": events}, new_version(folder))
    store_tables({"machine_events_2019": newer}, new_version(folder))
    aborted = new_version(folder)  # one table written to the end, the marker of the run missing
    events.limit(0).write.parquet(f"{aborted}/machine_events")
    assert load_table(spark, folder, "machine_events").count() == 1
    assert load_table(spark, folder, "machine_events_2019").count() == 2


def test_records_with_unreadable_values_are_set_aside_whole(spark, tmp_path):
    # Made-up export lines, some damaged on purpose.
    (tmp_path / "machine_events").mkdir()
    (tmp_path / "machine_events" / "part-0.csv").write_text("1,7,0,p,0.5,0.25\n2,7,0,p,half,0.25\n3,,0,p,,\n4,7,1,,,\n")
    counts = ingest_trace_2011(spark, str(tmp_path), str(tmp_path / "out"), tables=["machine_events"]).first()
    assert tuple(counts) == ("machine_events", 4, 2, 2)
    rejected = spark.read.parquet(str(tmp_path / "out" / "machine_events")).where("status = 'rejected'").collect()
    assert {r.time: r.raw_record for r in rejected} == {2: "2,7,0,p,half,0.25", 3: None}

    lines = tmp_path / "collection_events-0.json"
    lines.write_text('{"time":"1","collection_id":"5","type":0,"start_after_collection_ids":["7"]}\n'
                     '{"time":"1","collection_id":"6","priority":"high"}\n'
                     '{"time":"1","collection_id":"8","start_after_collection_ids":["7","x"]}\n')
    read = read_table(spark, str(lines), "collection_events", "json", keep_unreadable=True)
    assert {r.collection_id: r.raw_record is None for r in read.collect()} == {5: True, 6: False, 8: False}


def test_table_without_valid_rows_is_stored_with_both_sides(spark, tmp_path):
    from tests.tables import table
    from tracelens.sources import ingest

    events = table(spark, "machine_events", ["time", "machine_id", "event_type"], [(None, 1, 0), (None, 2, 1)])
    counts = ingest.store_tables({"machine_events": events}, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in counts] == [("machine_events", 2, 0, 2)]
    assert ingest.valid_rows(spark, str(tmp_path / "out"), "machine_events").count() == 0
