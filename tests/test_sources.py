"""Readers and writers: raw file layouts, permissive reads and table replacement rules."""

import os

import pytest
from pyspark.sql import functions as F

from pitlane.plans import ingest
from pitlane.sources import read_csv, read_json, read_parquet, readers, schemas, sinks
from pitlane.sources.sinks import replace_partitions, write_parquet
from tests.helpers import data_dir


def _stage_raw_files(spark, source_dir, root):
    """Write the raw Parquet tables of ``source_dir`` in the CSV and JSON file layout."""
    t = ingest.Tables.from_parquet(spark, source_dir)
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in ("circuits", "races"):
        t.raw(name).coalesce(1).write.options(header=True, **keep_spaces).csv(f"{root}/{name}.csv")
    for name in ("constructors", "drivers", "results"):
        t.raw(name).coalesce(1).write.json(f"{root}/{name}.json")
    t.raw("lap_times").repartition(3).write.options(**keep_spaces).csv(f"{root}/lap_times")
    for name, folder in (("pit_stops", "pit_stops.json"), ("qualifying", "qualifying")):
        docs = (
            t.raw(name)
            .withColumn("_doc", F.pmod(F.xxhash64(*t.raw(name).columns), F.lit(3)))
            .groupBy("_doc")
            .agg(F.to_json(F.collect_list(F.struct(*t.raw(name).columns)),
                           {"pretty": "true"}).alias("value"))
            .select("value")
        )
        docs.write.option("maxRecordsPerFile", 1).text(f"{root}/{folder}")


def test_raw_file_layout_loads_the_same_rows(spark, tmp_path):
    source = data_dir("odd")
    raw_root = str(tmp_path / "raw")
    _stage_raw_files(spark, source, raw_root)
    from_files = ingest.Tables(spark, ingest.raw_file_layout(raw_root))
    from_parquet = ingest.Tables.from_parquet(spark, source)
    for name in ingest.TABLE_NAMES:
        a = from_files.processed(name).drop("ingestion_date")
        b = from_parquet.processed(name).drop("ingestion_date")
        if name in ("circuits", "races", "lap_times"):
            # CSV cannot tell an empty text from a missing one.
            a = a.replace("", None)
            b = b.replace("", None)
        assert a.exceptAll(b).count() == 0, name
        assert b.exceptAll(a).count() == 0, name


def test_csv_binds_by_position_and_keeps_quoted_commas(spark, tmp_path):
    path = tmp_path / "c.csv"
    # Made-up rows for the test: a quoted comma, non-ASCII text, a bad number and "\N".
    path.write_text(
        'id,label,alt\n1,"Autódromo, Sul",-7\n2,plain,abc\n3,\\N,0\n4,short\n', encoding="utf-8"
    )
    rows = read_csv(spark, str(path), "x BIGINT, y STRING, z INT").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Autódromo, Sul", -7), (2, "plain", None), (3, "\\N", 0), (4, "short", None)
    ]


def test_json_lines_nested_and_bad_lines(spark, tmp_path):
    path = tmp_path / "d.json"
    # Made-up rows for the test: a quoted number in an int field and a broken line.
    path.write_text(
        '{"driverId": 1, "name": {"forename": "Ana", "surname": "Sá"}, "number": "7"}\n'
        '{"driverId": 2, "name": {"forename": "Bo"}, "extra": true}\n'
        '{"driverId": 3, "name": \n',
        encoding="utf-8",
    )
    rows = read_json(spark, str(path), schemas.DRIVERS).collect()
    assert rows[0].driverId == 1 and rows[0].number is None
    assert rows[0].name.surname == "Sá"
    assert rows[1].name.surname is None
    assert all(v is None for v in rows[2])


def test_multiline_json_array_gives_one_row_per_element(spark, tmp_path):
    path = tmp_path / "p.json"
    path.write_text('[\n {"raceId": 1, "stop": "1"},\n {"raceId": 2, "stop": "2"}\n]\n')
    rows = read_json(spark, str(path), schemas.PIT_STOPS, multi_line=True).collect()
    assert [(r.raceId, r.stop) for r in rows] == [(1, "1"), (2, "2")]


def test_overwrite_replaces_every_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    write_parquet(df, path, partition_by="k")
    write_parquet(df.where("k = 2"), path, partition_by="k")
    assert [r.k for r in read_parquet(spark, path).collect()] == [2]


def test_folders_hold_all_rows_of_their_value(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(30_000).selectExpr(
        "nullif(id % 300, 7) - 5 as k", "if(id % 3 = 0, null, string(id)) as v", "float(id / 2) as f",
        "timestamp_ntz'2020-02-03 04:05:06.789' as at", "date'1960-02-03' as day",
    )
    write_parquet(df, path, partition_by="k")
    got = read_parquet(spark, path, df.select("v", "f", "at", "day", "k").schema).select(df.columns)
    assert got.exceptAll(df).count() == 0 and got.count() == 30_000
    folders = [name for name in os.listdir(path) if name.startswith("k=")]
    assert len(folders) == 300 and "k=__HIVE_DEFAULT_PARTITION__" in folders and "k=-5" in folders
    assert all(len(os.listdir(f"{path}/{name}")) == 1 for name in folders)
    assert os.listdir(tmp_path) == ["t"]


def test_failed_write_leaves_old_folders(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    write_parquet(df, path, partition_by="k")
    with pytest.raises(Exception, match="unreadable"):
        write_parquet(df.selectExpr("k", "if(k = 2, raise_error('unreadable'), v) as v"), path, partition_by="k")
    assert sorted(r.k for r in read_parquet(spark, path).collect()) == [1, 2]
    assert os.listdir(tmp_path) == ["t"]


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    path = str(tmp_path / "t")
    write_parquet(spark.range(200).selectExpr("id as k", "id as v"), path, partition_by="k")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    spark.sparkContext.setJobGroup("listing", "list the folders of a table")
    try:
        read_parquet(spark, path)
        assert spark.conf.get(setting) == "10000"
    finally:
        spark.conf.set(setting, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker()
    stages = [s for job in jobs.getJobIdsForGroup("listing") for s in jobs.getJobInfo(job).stageIds]
    assert stages and max(jobs.getStageInfo(s).numTasks for s in stages) <= 64


def test_files_of_failed_attempts_are_left_out(spark, tmp_path):
    path = str(tmp_path / "t")
    writer = sinks._folder_writer

    def once_more(written, attempts, column):
        write = writer(written, attempts, column)

        def twice(batches):
            rows = list(batches)
            list(write(iter(rows)))  # Made up for the test: an attempt whose end nobody hears of.
            yield from write(iter(rows))

        return twice

    df = spark.range(40).selectExpr("id % 4 as k", "id as v")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sinks, "_folder_writer", once_more)
        write_parquet(df, path, partition_by="k")
    assert sorted(r.v for r in read_parquet(spark, path).collect()) == list(range(40))


def test_new_partitions_are_moved_in_and_known_ones_replaced(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    overwritten, overwrite = [], sinks._overwrite_partitions

    def noted(df, *args):
        overwritten.append(sorted(r.k for r in df.collect()))
        overwrite(df, *args)

    monkeypatch.setattr(sinks, "_overwrite_partitions", noted)
    rows = lambda: sorted(tuple(r) for r in read_parquet(spark, path).select("k", "v").collect())
    replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"), path, "k")
    assert overwritten == [] and rows() == [(1, "a"), (2, "b")]
    replace_partitions(spark.createDataFrame([(2, "c"), (3, "d")], "k INT, v STRING"), path, "k")
    assert overwritten == [[2]] and rows() == [(1, "a"), (2, "c"), (3, "d")]
    assert os.listdir(tmp_path) == ["t"]


def test_replace_partitions_leaves_others(spark, tmp_path):
    path = str(tmp_path / "t")
    write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"), path,
                  partition_by="k")
    replace_partitions(spark.createDataFrame([(2, "c")], "k INT, v STRING"), path, "k")
    replace_partitions(spark.createDataFrame([(2, "c")], "k INT, v STRING"), path, "k")
    got = sorted(tuple(r) for r in read_parquet(spark, path).select("k", "v").collect())
    assert got == [(1, "a"), (2, "c")]


def test_create_only_write_fails_when_present(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "k INT")
    write_parquet(df, path, mode="errorifexists")
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        write_parquet(df, path, mode="errorifexists")


def test_ingest_rerun_replaces_rows(spark, tmp_path):
    root = str(tmp_path / "processed")
    src = ingest.parquet_layout(data_dir("odd"))["races"]
    first = ingest.ingest(spark, "races", src, root, label="one").count()
    again = ingest.ingest(spark, "races", src, root, label="two")
    assert again.count() == first
    assert {r.data_source for r in again.select("data_source").distinct().collect()} == {"two"}
    assert again.columns == list(ingest.DATASETS["races"].order)
    assert dict(again.dtypes)["race_year"] == "int"


def test_ingest_all_counts_equal_raw_counts(spark, tmp_path):
    from tests.helpers import duck

    d = data_dir("odd")
    counts = dict(ingest.ingest_all(spark, ingest.parquet_layout(d), str(tmp_path / "p")).collect())
    con = duck(d)
    for name in ingest.TABLE_NAMES:
        assert counts[name] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]


def test_ingest_all_reports_failed_table(spark, tmp_path):
    layout = ingest.parquet_layout(data_dir("odd"))
    layout["drivers"] = ingest.RawSource(str(tmp_path / "missing.parquet"), "parquet")
    with pytest.raises(ingest.IngestError) as err:
        ingest.ingest_all(spark, layout, str(tmp_path / "p"))
    assert err.value.table == "drivers"


def test_processed_tables_have_declared_names_and_types(spark, tmp_path):
    root = str(tmp_path / "processed")
    layout = ingest.parquet_layout(data_dir("odd"))
    for name, spec in ingest.DATASETS.items():
        declared = {f.name: f.dataType.simpleString() for f in spec.processed_schema()}
        conformed = ingest.conform_table(name, ingest.read_raw(spark, name, layout[name]))
        written = ingest.ingest(spark, name, layout[name], root)
        for df in (conformed, written):
            assert df.columns == list(spec.order), name
            assert {c: t for c, t in df.dtypes} == declared, name


@pytest.mark.parametrize("on_disk", [True, False])
def test_whole_tables_are_read_like_pruned_ones(spark, tmp_path, monkeypatch, on_disk):
    path = str(tmp_path / "a = b" / "t")
    df = spark.range(40).selectExpr("nullif(id % 8, 3) - 2 as k", "id as v")
    write_parquet(df, path, partition_by="k")
    if not on_disk:
        monkeypatch.setattr(readers, "disk_folder", lambda spark, path: None)
    got = readers.read_all_folders(spark, path, df.select("v", "k").schema, "k")
    assert got.schema == read_parquet(spark, path, got.schema).schema
    rows = lambda table: sorted((r.v, r.k) for r in table.collect())
    assert rows(got) == rows(read_parquet(spark, path, got.schema)) == rows(df)
