"""Published versions of the star schema, and the comparison of staged runs."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.jobs import compare, staging, versions
from starmart.jobs.staging import STAR_TABLE_NAMES
from starmart.plans import star
from starmart.sinks.files import read_staged
from starmart.sources import inputs
from tests.compare import same_rows


@pytest.fixture(scope="module")
def found(spark, sf0001):
    return inputs.read_inputs(spark, sf0001)


@pytest.fixture(scope="module")
def earlier(found):
    return replace(found, arrivals=found.arrivals.where("i94mon < 6"))


def test_versions_switch_at_once_and_back(spark, found, earlier, tmp_path, monkeypatch):
    root = str(tmp_path)
    with pytest.raises(versions.UnknownVersion):
        versions.current_version(spark, root)
    assert versions.publish_star_schema(earlier, root) == 1
    first = {t: df.collect() for t, df in versions.read_version(spark, root, STAR_TABLE_NAMES).items()}

    def stops(own_inputs, folder):
        staging.stage_labels(own_inputs.label_files, folder)
        raise RuntimeError("stopped half-way")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "stage_star_schema", stops)
        with pytest.raises(RuntimeError, match="half-way"):
            versions.publish_star_schema(found, root)
    assert (versions.current_version(spark, root), versions.published_versions(spark, root)) == (1, [1])

    latest = versions.publish_star_schema(found, root)
    assert versions.current_version(spark, root) == latest
    # As if the switch had stopped before its end.
    os.remove(os.path.join(root, "switch-2", "_SUCCESS"))
    assert versions.current_version(spark, root) == 1
    versions.switch_to(spark, root, latest)
    facts = versions.read_version(spark, root, ["fact_immigration"])["fact_immigration"].count()
    assert facts == star.fact_immigration(found.arrivals).count() > len(first["fact_immigration"])
    versions.switch_to(spark, root, 1)
    again = versions.read_version(spark, root, STAR_TABLE_NAMES)
    assert all(same_rows(again[t].collect(), rows) for t, rows in first.items())
    assert versions.read_version(spark, root, ["fact_immigration"], latest)["fact_immigration"].count() == facts
    rows = versions.version_manifest(spark, root).collect()
    assert len(rows) == 18 and {r["version"] for r in rows if r["is_current"]} == {1}
    assert {r["table_name"]: r["n_rows"] for r in rows if r["version"] == 1} == {t: len(x) for t, x in first.items()}
    with pytest.raises(versions.UnknownVersion):
        versions.switch_to(spark, root, 2)


def test_rows_without_a_partner(spark, found, earlier, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    staging.stage_star_schema(earlier, old)
    staging.stage_star_schema(found, new)
    report = {r["table_name"]: r for r in compare.compare_star_schemas(spark, old, new, str(tmp_path / "there")).collect()}
    back = {r["table_name"]: r for r in compare.compare_star_schemas(spark, new, old, str(tmp_path / "back")).collect()}
    assert set(report) == set(STAR_TABLE_NAMES)
    for name, r in report.items():
        spec = star.SPECS[name]
        rows = [read_staged(spark, root, name).drop(*([spec.id_col] if spec.id_col else [])) for root in (old, new)]
        assert (r["rows_old"], r["rows_new"]) == (rows[0].count(), rows[1].count())
        assert r["only_old"] == len(rows[0].exceptAll(rows[1]).collect()) and r["only_new"] == len(rows[1].exceptAll(rows[0]).collect())
        assert (back[name]["only_old"], back[name]["only_new"]) == (r["only_new"], r["only_old"])
        written = spark.read.parquet(str(tmp_path / "there" / name)).groupBy("side").agg(F.sum("n_rows")).collect()
        assert dict(map(tuple, written)) == {s: n for s, n in (("old", r["only_old"]), ("new", r["only_new"])) if n}
    assert report["fact_immigration"]["only_new"] > 0


def test_repeated_rows_pair_off(spark):
    spec = star.COUNTRY_CODE
    frame = lambda rows: spark.createDataFrame(rows, spec.schema)
    rows = compare.matched_counts(frame([("1", None)] * 3 + [("2", "b")]), frame([("1", None)] * 5), spec).collect()
    assert {(r["code"], r["n_old"], r["n_new"]) for r in rows} == {("1", 3, 5), ("2", 1, 0)}
