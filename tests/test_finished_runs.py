"""Published versions, and what is answered from them."""

import pytest

from wellcrest.functions import frames
from wellcrest.operators.quality import QualityGateError
from wellcrest.plans import etl
from wellcrest.plans.report_bundle import report_datasets
from wellcrest.sources import io
from wellcrest.sources.tables import StudyTables


def same(a, b):
    """Equal rows, with numbers equal to nine digits."""
    def rows(df):
        return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    assert a.columns == b.columns and rows(a) == rows(b)


def test_copies_of_exports_are_deleted_once_they_have_served(spark, sf_small, tmp_path):
    t, exports = StudyTables(spark, sf_small), str(tmp_path / "exports")
    t.survey.write.csv(exports, header=True, nullValue="NA")
    before = set(io.list_names(spark, frames.shared_dir(spark)))
    res = etl.run_from_exports(spark, exports, t.catalog, t.interventions, t.operations, str(tmp_path / "runs"))
    left = {name.rsplit("-", 1)[0] for name in set(io.list_names(spark, frames.shared_dir(spark))) - before}
    assert "stage" in left and not {"exports", "numbered"} & left
    assert res.enriched.count() == res.tables["respondents"].count() == t.survey.count() and io.path_exists(spark, exports)


def test_catalogue_key_that_no_record_has_is_named(spark, sf_small, tmp_path):
    # made-up records without a time zone
    (tmp_path / "a.json").write_text('[{"company_id": "CO-1", "company_size": "MNC", "more": 1}, {"company_id": "CO-2", "city": "Lima"}]')
    catalog = io.scan_catalog_json(spark, str(tmp_path))
    assert catalog.columns == ["company_id", "company_size", "city"] and catalog.where("city is null").count() == 1
    t = StudyTables(spark, sf_small)
    with pytest.raises(QualityGateError, match="timezone"):
        etl.load_catalog(spark, catalog, "made up", t.organizations, t.locations, t.survey)


def test_all_checks_of_a_run_share_one_scan(spark, sf_small, tmp_path):
    """Checks, threshold, distributions and report come from one scan; numbering the respondents takes two."""
    t, reads = StudyTables(spark, sf_small), spark.sparkContext.accumulator(0)

    def counted(batches):
        reads.add(1)
        yield from batches

    survey = t.survey.coalesce(1).mapInArrow(counted, t.survey.schema)
    etl.run_external(spark, survey, t.catalog, t.interventions, t.operations, str(tmp_path))
    assert reads.value == 3
