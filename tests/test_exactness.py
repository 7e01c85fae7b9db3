"""Rules with exact expected values, and what a failed or partial input leaves behind."""

import os

import pytest
from pyspark.sql import functions as F

from wellcrest.functions.exprs import fold, scaled_draw
from wellcrest.operators import quality, report
from wellcrest.plans import  jobs
from wellcrest.sources import io
from wellcrest.sources.tables import StudyTables


def test_draw_is_floored_exactly(spark):
    got = spark.range(1).select(scaled_draw(F.lit(2362232012), F.lit(20)).alias("d"), scaled_draw(F.lit(2**32 - 1), F.lit(7)).alias("e")).first()
    assert (got.d, got.e) == (10, 6)


def test_every_character_folds_as_in_unicode(spark):
    points = [i for i in range(1, 0x110000) if not 0xD800 <= i < 0xE000 and chr(i).casefold() != chr(i)]
    df = spark.createDataFrame([(chr(i), chr(i).casefold()) for i in points], "c string, want string")
    assert df.where(fold("c") != F.col("want")).collect() == []


def test_display_values_are_rounded_once(spark):
    columns = ["high_risk_rate", "risk_delta_pp", *report.EXECUTIVE_TWO_DP]
    row = spark.createDataFrame([("a", "s", "c", "t", 1, 1, "id", *[0.1250000004] * len(columns))],
                                ["company_alias", "company_size", "country", "city", "respondents", "active_interventions", "company_id", *columns])
    assert report.executive_table(row).first().burnout_avg == 0.13


def test_csv_keeps_nulls_and_empty_strings_apart(spark, tmp_path):
    texts = [("", None, 1), (None, "", None), (" a ", 'q",\n', 2), ("\\N", "\\N~", 3), ("\\N~~", "x\\N", 4)]
    df = spark.createDataFrame(texts, "a string, b string, n bigint")
    io.write_csv(df, str(tmp_path / "t"))
    assert sorted(map(str, io.read_csv_table(spark, str(tmp_path / "t"), df.schema).collect())) == sorted(map(str, df.collect()))


def test_survey_columns_bind_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("response_id,job_role,gender\nr1,QA Engineer,Male\n")
    (tmp_path / "2.csv").write_text('gender,response_id,job_role,extra\n"Fe,male",r3,DevOps,x\nNA,r4,,y\n')
    survey, columns = io.scan_survey_csv(spark, str(tmp_path))
    got = {r.response_id: (r.job_role, r.gender, r.age) for r in survey.collect()}
    assert got == {"r1": ("QA Engineer", "Male", None), "r3": ("DevOps", "Fe,male", None), "r4": (None, None, None)}
    assert columns == 4 and len(survey.columns) == 29


def test_missing_columns_are_named_and_stop_a_run(spark, sf_small, tmp_path):
    changed = (("survey_responses", "gender"), ("company_catalog", "timezone"))
    (tmp_path / "in").mkdir()
    for file in os.listdir(sf_small):
        if file.removesuffix(".parquet") not in dict(changed):
            os.symlink(f"{sf_small}/{file}", tmp_path / "in" / file)
    for name, gone in changed:
        spark.read.parquet(f"{sf_small}/{name}.parquet").drop(gone).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    got = jobs.check_required_columns(spark, str(tmp_path / "in")).collect()
    assert [tuple(r) for r in got] == [("survey_responses", "gender"), ("company_catalog", "timezone")]
    with pytest.raises(quality.QualityGateError, match="gender"):
        jobs.survey_etl_external(spark, str(tmp_path / "in"))


def test_report_is_gated(spark, odd_dir):
    with pytest.raises(quality.QualityGateError):
        jobs.write_report_json(spark, odd_dir)


def test_local_run_and_its_modelled_context(spark, sf_small):
    enriched = jobs.survey_etl(spark, sf_small)
    assert enriched.count() == StudyTables(spark, sf_small).survey.count()
    assert enriched.where("company_id is null or company_size <> company_size_company").count() == 0
    plan = jobs.intervention_plan(spark, sf_small)
    rows = plan.collect()
    assert sorted(rows) == sorted(jobs.intervention_plan(spark, sf_small).collect())
    assert all(r.status in ("Active", "Planned", "Completed", "Paused") and r.start_month <= (r.end_month or "9") for r in rows)
    assert all(0 <= r.coverage_percent <= 100 and r.monthly_cost > 0 for r in rows)
    months = jobs.operations_generate(spark, sf_small).groupBy("company_id").agg(F.count_distinct("period_month").alias("n"), F.count("*").alias("rows"))
    assert [tuple(r) for r in months.select("n", "rows").distinct().collect()] == [(12, 12)]


def test_large_csv_files_are_read_by_many_tasks(spark, tmp_path):
    """Made-up answers, some with quotes and line breaks."""
    rows = [f'r{i},"say \\"hi\\" {i}",\'{i}' for i in range(3000)]
    (tmp_path / "plain part.csv").write_text("response_id,job_role,gender\n" + "\n".join(rows).replace('\\"', "") + "\n")
    (tmp_path / "broken.csv").write_text("response_id,job_role,gender\n" + "\n".join(f'b{i},"two \\" lines\nof \\" text",x' for i in range(3000)))
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16KB")
    try:
        sizes = {f: n for files in io.csv_headers(spark, str(tmp_path)).values() for f, n in files.items()}
        assert [f.rsplit("/", 1)[1] for f in io.divisible_files(spark, sizes)] == ["plain part.csv"]
        survey, columns = io.scan_survey_csv(spark, str(tmp_path))
        found = {r.response_id: r.job_role for r in survey.select("response_id", "job_role").collect()}
        tasks = survey.where("response_id like 'r%'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert columns == 3 and len(found) == survey.count() == 6000 and tasks > 2
    assert found["r7"] == "say hi 7" and found["b7"] == 'two " lines\nof " text'


def test_csv_outputs_are_small_compressed_files(spark, tmp_path, monkeypatch):
    """A quoted field may hold a line break, so one task reads a whole file; no file may grow with the table."""
    monkeypatch.setattr(io, "FILE_ROWS", 10)
    df = spark.range(0, 25, 1, 1).selectExpr("id", "concat('line\n', id) as text")
    io.write_csv(df, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("*.csv.gz"))) == len(list((tmp_path / "t").glob("part-*"))) == 3
    assert sorted(io.read_csv_table(spark, str(tmp_path / "t"), df.schema).collect()) == sorted(df.collect())
