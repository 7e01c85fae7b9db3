"""Whole-job behaviour: draws, cube, bundle, ETL gate and writes, file round trips, streams."""

import glob
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise
from wellcrest.operators import quality as Q
from wellcrest.operators import report as R
from wellcrest.operators.assign import assign_companies
from wellcrest.plans import etl, jobs
from wellcrest.plans.report_bundle import DATASETS, kpi_filter_cube, report_bundle, report_datasets
from wellcrest.sources import io
from wellcrest.sources.tables import CATALOG_SCHEMA, OPERATIONS_SCHEMA, StudyTables, SURVEY_SCHEMA
from wellcrest.streaming import survey_stream


def _cat_row(cid, size, roles):
    return (cid, f"Alias {cid}", size, roles, "SaaS", "Hybrid-flex", "Chile", "Santiago", "South America", 1.0, 2.0,
            "UTC")


def test_draw_frequencies_follow_weights(spark):
    # three Startup candidates weigh 28, 21, 14 of 63; an MNC pair weighs 11 and 9 of 20
    cat = spark.createDataFrame([
        _cat_row("S-1", "Startup", "QA"), _cat_row("S-2", "Startup", "QA|QA"), _cat_row("M-1", "MNC", "QA"),
        _cat_row("M-2", "MNC", "QA"),
    ], CATALOG_SCHEMA)
    n = 30000
    resp = spark.range(n).select(
        F.format_string("RSP-%06d", F.col("id") + 1).alias("respondent_id"),
        F.when(F.col("id") % 2 == 0, "Startup").otherwise("MNC").alias("company_size"),
        F.lit("QA").alias("job_role"),
    )
    out = assign_companies(resp, cat)
    assert out.count() == n
    freq = {r.company_id: r["count"] for r in out.groupBy("company_id").count().collect()}
    half = n / 2
    # S-2 lists the role twice: two adjacent candidates (21 + 14)
    assert freq["S-1"] / half == pytest.approx(28 / 63, abs=0.015)
    assert freq["S-2"] / half == pytest.approx(35 / 63, abs=0.015)
    assert freq["M-1"] / half == pytest.approx(11 / 20, abs=0.015)
    assert None not in freq


def test_assignment_is_eligible(spark, sf_small):
    t = StudyTables(spark, sf_small)
    e = jobs.enrich_respondents(spark, sf_small)
    assert e.count() == t.survey.count()
    bad = e.where(F.col("company_id").isNotNull() & (
        (F.col("company_size") != F.col("company_size_company"))
        | ~F.array_contains(F.split("supported_roles", r"\|"), F.col("job_role"))))
    assert bad.count() == 0


def _kpis_for(enriched, interventions, size, mode, role):
    view = R.filter_view(enriched, interventions, company_size=[size] if size else None,
                         work_mode=[mode] if mode else None, job_role=[role] if role else None)
    return R.kpis(view).collect()[0]


def test_kpi_cube_matches_filtered_kpis(spark, sf_small):
    enriched = jobs.attach_context(spark, sf_small)
    iv = StudyTables(spark, sf_small).interventions
    cube = {(r.company_size, r.work_mode, r.job_role): r for r in kpi_filter_cube(enriched).collect()}
    keys = sorted(cube, key=lambda k: tuple("" if x is None else x for x in k))
    picks = [(None, None, None)] + keys[:: max(1, len(keys) // 8)]
    for k in picks:
        want = _kpis_for(enriched, iv, *k)
        got = cube[k]
        assert got.records == want.records
        for f in ("high_risk_pct", "gap_pct", "monthly_investment_k"):
            assert got[f] == pytest.approx(want[f], rel=1e-9, abs=1e-9)


def test_bundle_counts_and_empty_view(spark, sf_small):
    t = StudyTables(spark, sf_small)
    enriched = jobs.attach_context(spark, sf_small)
    counts = {r.dataset: r.rows for r in report_bundle(enriched, t.interventions, t.operations,
                                                       company_size=["MNC", "Large"]).collect()}
    ds, view = report_datasets(enriched, t.interventions, t.operations, company_size=["MNC", "Large"])
    try:
        assert counts == {k: ds[k].count() for k in DATASETS}
    finally:
        view.unpersist()
    empty = {r.dataset: r.rows for r in report_bundle(enriched, t.interventions, t.operations,
                                                      company_size=["Nope"]).collect()}
    assert empty["kpis"] == 1 and all(v == 0 for k, v in empty.items() if k != "kpis")
    ds, view = report_datasets(enriched, t.interventions, t.operations, company_size=["Nope"])
    try:
        k = ds["kpis"].collect()[0]
        assert (k.records, k.high_risk_pct, k.gap_pct, k.monthly_investment_k) == (0, 0.0, 0.0, 0.0)
        assert ds["role_mode_matrix"].columns == ["job_role", "Hybrid", "Onsite", "Remote"]
    finally:
        view.unpersist()


def test_etl_writes_one_committed_run(spark, sf_small):
    t = StudyTables(spark, sf_small)
    out = tempfile.mkdtemp(prefix="etl-")
    res = etl.run_external(spark, t.survey, t.catalog, t.interventions, t.operations, out)
    assert io.latest_run(spark, out) == res.run_dir
    counts = {r.table_name: r.rows for r in etl.read_back_counts(spark, res.run_dir).collect()}
    assert counts["enriched"] == t.survey.count() == counts["respondents"]
    assert counts["companies"] == t.catalog.count()
    assert counts["interventions"] == t.interventions.count()
    assert counts["operations"] == t.operations.count()
    back = io.read_csv_table(spark, f"{res.run_dir}/enriched", res.enriched.schema)
    assert back.exceptAll(res.enriched).count() == 0 and res.enriched.exceptAll(back).count() == 0
    report = spark.read.schema(res.report.schema).json(f"{res.run_dir}/quality_report").collect()
    assert len(report) == 1 and report[0].rows == t.survey.count()
    assert report[0].columns_enriched == 56 and report[0].respondent_id_unique is True
    again = etl.run_external(spark, t.survey, t.catalog, t.interventions, t.operations, out)
    assert io.latest_run(spark, out) == again.run_dir
    assert again.enriched.exceptAll(res.enriched).count() == 0


def test_stored_steps_leave_no_shuffle_files(spark, tmp_path):
    """Only what a step stored stays on disk, and the session's setting is as before."""
    disks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {f for disk in disks for f in glob.glob(f"{disk}/*/shuffle_*")}

    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(key), shuffled()
    stored = materialise(spark.range(1000).repartition(3, "id"), "rows")
    for _ in range(50):  # files are deleted in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before and stored.count() == 1000 and spark.conf.get(key) == setting


def test_failed_gate_writes_nothing(spark, sf_small):
    t = StudyTables(spark, sf_small)
    # Startup companies offering one role only leave size-role pairs uncovered
    cat = t.catalog.withColumn(
        "supported_roles",
        F.when(F.col("company_size") == "Startup", F.lit("QA Engineer")).otherwise(F.col("supported_roles")))
    out = tempfile.mkdtemp(prefix="etl-fail-")
    with pytest.raises(Q.QualityGateError):
        etl.run_external(spark, t.survey, cat, t.interventions, t.operations, out)
    assert os.listdir(out) == []


def test_survey_csv_round_trip(spark, odd_dir):
    survey = StudyTables(spark, odd_dir).survey
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "exports")
    cols = list(reversed(survey.columns))
    survey.select(*[
        F.coalesce(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if c == "submitted_at" else F.col(c).cast("string"),
                   F.lit("NA")).alias(c) for c in cols
    ]).write.option("header", True).csv(path)
    back, ncols = io.scan_survey_csv(spark, path)
    assert ncols == 29 and back.schema == SURVEY_SCHEMA
    assert back.exceptAll(survey).count() == 0 and survey.exceptAll(back).count() == 0
    with pytest.raises(FileNotFoundError):
        io.scan_survey_csv(spark, path + "-missing")


def test_catalog_json_arrays(spark):
    d = tempfile.mkdtemp(prefix="json-")
    # made-up catalogue records, one JSON array per file, with extra keys and one absent key
    with open(os.path.join(d, "a.json"), "w") as f:
        f.write('[{"company_id": "CO-1", "company_alias": "A", "company_size": "MNC", "supported_roles": "QA", '
                '"primary_segment": null, "remote_policy": "x", "country": "Perú", "city": "Lima", "region": "r", '
                '"latitude": 1.5, "longitude": -2, "timezone": "UTC", "extra": 1, "other": [1, 2]},\n'
                '{"company_id": "CO-2", "company_alias": "B", "company_size": "Large", "latitude": 0, "longitude": 0}]')
    with open(os.path.join(d, "b.json"), "w") as f:
        f.write('[{"company_id": "CO-3", "company_size": "Startup", "latitude": 3, "longitude": 4, "city": "Zürich"}]')
    cat = io.scan_catalog_json(spark, d)
    assert cat.schema == CATALOG_SCHEMA
    rows = {r.company_id: r for r in cat.collect()}
    assert set(rows) == {"CO-1", "CO-2", "CO-3"}
    assert rows["CO-1"].country == "Perú" and rows["CO-1"].longitude == -2.0 and rows["CO-2"].timezone is None
    assert rows["CO-3"].city == "Zürich"


def test_processed_reload_without_context(spark, sf_small):
    enriched = jobs.attach_context(spark, sf_small)
    run = tempfile.mkdtemp(prefix="reload-")
    io.write_csv(enriched.drop("experience_group"), f"{run}/enriched")
    back, iv, ops = etl.reload_processed(spark, run, enriched.schema)
    assert iv.count() == 0 and ops.count() == 0 and ops.schema == OPERATIONS_SCHEMA
    assert back.drop("burnout_segment").exceptAll(enriched).count() == 0
    assert back.where("burnout_segment is null").count() == 0
    with pytest.raises(FileNotFoundError):
        etl.reload_processed(spark, run + "-none", enriched.schema)


def _land(spark, df, landing, name):
    tmp = tempfile.mkdtemp(prefix="part-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "p"))
    part = [f for f in os.listdir(os.path.join(tmp, "p")) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(tmp, "p", part), os.path.join(landing, name))


def test_stream_ingest_resumes_exactly_once(spark, sf_small):
    survey = StudyTables(spark, sf_small).survey
    files = sorted(r[0] for r in survey.select("source_file").distinct().collect())
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(root, x) for x in ("landing", "table", "ckpt"))
    for i, f in enumerate(files[:3]):
        _land(spark, survey.where(F.col("source_file") == f), landing, f"part-{i:03d}.parquet")
    first = survey_stream.ingest_survey(spark, landing, table, ckpt).count()
    for i, f in enumerate(files[3:], start=3):
        _land(spark, survey.where(F.col("source_file") == f), landing, f"part-{i:03d}.parquet")
    out = survey_stream.ingest_survey(spark, landing, table, ckpt)
    again = survey_stream.ingest_survey(spark, landing, table, ckpt)
    assert 0 < first < survey.count()
    assert out.exceptAll(survey).count() == 0 and survey.exceptAll(out).count() == 0
    assert again.count() == survey.count()


def test_stream_upsert_latest_report_wins(spark):
    rows = [
        ("C1", "2025-07", 1.0, "2025-08-01 00:00:00"),
        ("C1", "2025-07", 2.0, "2025-09-01 00:00:00"),
        ("C1", "2025-08", 3.0, "2025-09-02 00:00:00"),
        ("C2", "2025-07", 4.0, "2025-08-03 00:00:00"),
    ]
    late = [("C1", "2025-07", 9.0, "2025-07-31 00:00:00"), ("C2", "2025-07", 5.0, "2025-12-01 00:00:00"),
            ("C2", "2025-07", 5.0, "2025-12-01 00:00:00")]

    def frame(rs):
        df = spark.createDataFrame(rs, "company_id string, period_month string, m double, ts string")
        return df.select(
            "company_id", "period_month", F.col("m").alias("avg_meetings_per_week"),
            *[F.lit(None).cast("double").alias(c) for c in OPERATIONS_SCHEMA.fieldNames()[3:8]],
            F.to_timestamp("ts").alias("reported_at"),
        )

    root = tempfile.mkdtemp(prefix="upsert-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    _land(spark, frame(rows), landing, "part-000.parquet")
    survey_stream.upsert_operations(spark, landing, out, ckpt)
    _land(spark, frame(late), landing, "part-001.parquet")
    cur = {(r.company_id, r.period_month): r.avg_meetings_per_week
           for r in survey_stream.upsert_operations(spark, landing, out, ckpt).collect()}
    assert cur == {("C1", "2025-07"): 2.0, ("C1", "2025-08"): 3.0, ("C2", "2025-07"): 5.0}


def _many_small_exports(spark, sf_small, folder):
    survey_file = os.path.join(sf_small, "survey_responses.parquet")
    os.mkdir(folder)
    for i in range(20):
        shutil.copy(survey_file, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_many_small_exports_are_ingested_in_one_batch(spark, sf_small, tmp_path):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    _many_small_exports(spark, sf_small, landing)
    assert survey_stream.ingest_survey(spark, landing, table, ckpt).count() == 20 * StudyTables(spark, sf_small).survey.count()
    assert [n for n in os.listdir(f"{ckpt}/commits") if n.isdigit()] == ["0"]


def test_many_small_exports_give_one_snapshot_of_counts(spark, sf_small, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    _many_small_exports(spark, sf_small, landing)
    counts = survey_stream.stream_distributions(spark, landing, out, ckpt)
    want = jobs.value_distributions(spark, sf_small)
    assert sorted((r[0], r[1], r[2]) for r in counts.collect()) == sorted((r[0], r[1], 20 * r[2]) for r in want.collect())
    assert len([n for n in os.listdir(out) if n.startswith(survey_stream.SNAPSHOT_MARK)]) == 1


def test_many_landed_files_are_listed_by_few_tasks(spark, sf_small, tmp_path):
    landing, tracker = str(tmp_path / "landing"), spark.sparkContext.statusTracker()
    rows = StudyTables(spark, sf_small).survey.limit(100).repartition(100, "source_line")
    rows.write.option("maxRecordsPerFile", 1).parquet(landing)
    before = max(tracker.getJobIdsForGroup())
    survey_stream.stream_distributions(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    spark.range(1).collect()
    infos = [tracker.getJobInfo(job) for job in range(before + 1, max(tracker.getJobIdsForGroup()))]
    tasks = [stage.numTasks for info in infos if info for s in info.stageIds if (stage := tracker.getStageInfo(s))]
    assert tasks and max(tasks) < 100


def test_files_are_found_at_any_depth(spark, tmp_path):
    (tmp_path / "2025-07" / "p00").mkdir(parents=True)
    for name in ("a.csv", "2025-07/b.csv", "2025-07/p00/c d.csv"):
        (tmp_path / name).write_text("made up")
    found = io.list_files(spark, str(tmp_path))
    assert {s.getPath().getName(): s.getLen() for s in found} == {"a.csv": 7, "b.csv": 7, "c d.csv": 7}
    assert [s.getPath().getName() for s in io.list_files(spark, str(tmp_path / "a.csv"))] == ["a.csv"]
