"""Panel reports, rosters and written tables against plain Python on the small test tables."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.plans import enrichment, modeling, panel, places, segregation
from tessera.sources import text_reports, workbooks
from tessera.sources.reconciliation import text_line_status
from tessera.sources.schema import MEASURES, TARGETS
from tessera.sources.tables import Tables


@pytest.fixture(scope="module")
def school_rows(spark, small_dir):
    return panel.school_panel(spark, small_dir).toPandas()


def close(a, b) -> bool:
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_measure_distribution(spark, small_dir, school_rows):
    got = {(r.year, r.variable): r for r in panel.measure_distribution_by_year(spark, small_dir).collect()}
    assert set(got) == {(y, m) for y in school_rows.year.unique() for m in MEASURES}
    for (year, measure), r in got.items():
        own = school_rows[school_rows.year == year][measure].dropna().to_numpy()
        expected = [None] * 7 if not len(own) else [
            own.mean(), statistics.stdev(own) if len(own) > 1 else None, own.min(), *np.quantile(own, [.25, .5, .75]),
            own.max()]
        assert r.n == len(own)
        assert all(close(a, b) for a, b in zip((r["mean"], r["std"], r["min"], r.q25, r.median, r.q75, r["max"]), expected))


def test_cohort_attrition(spark, small_dir):
    rows = panel.stacked_vintages(spark, small_dir).select("school_id", "year", *TARGETS).toPandas()
    cohort = set(rows[rows.year == 2025].school_id.dropna())
    got = panel.cohort_attrition(spark, small_dir).collect()
    assert len(got) == 4 * rows.year.nunique()
    for r in got:
        own = rows[rows.year == r.year]
        kept = own.school_id.isin(cohort)
        assert (r.n_kept, r.n_dropped) == (kept.sum(), (~kept).sum())
        for side, mean in ((own[kept], r.mean_kept), (own[~kept], r.mean_dropped)):
            values = side[r.outcome].dropna()
            assert close(mean, float(values.mean()) if len(values) else None)


def test_school_roster_match(spark, small_dir, school_rows):
    name = lambda text: (text or "").strip().lower() or None
    schools, places_, patched = {}, {}, set()
    for r in school_rows[school_rows.year == 2025].itertuples():
        schools.setdefault(name(r.school_name), set()).add(r.school_id)
    for r in spark.read.parquet(f"{small_dir}/school_locations.parquet").where("STATE = 'LK'").collect():
        places_.setdefault(name(r.NAME), set()).add(r.NCESSCH)
    for r in spark.read.parquet(f"{small_dir}/coord_patches.parquet").collect():
        patched.add(name(r.school_name))
    got = {r.name: r for r in enrichment.school_roster_match(spark, small_dir).collect()}
    assert set(got) == set(schools) | set(places_)
    for key, r in got.items():
        n, m = len(schools.get(key, ())), len(places_.get(key, ()))
        status = "no_name" if key is None else "matched" if n and m else "panel_only" if n else "roster_only"
        assert (r.n_schools, r.n_locations, r.status, r.patched) == (n, m, status, key is not None and key in patched)


def test_segregation_features_agree_with_indices(spark, small_dir, school_rows):
    wide = segregation.segregation_features(spark, small_dir).toPandas()
    assert len(wide) == school_rows.x_enrollment.notna().sum()
    index = {(r.year, r.pair): r.d for r in segregation.dissimilarity_index(spark, small_dir).collect()}
    for year, own in wide.groupby("year"):
        assert math.isclose(own.county_enrollment.iloc[0], own.x_enrollment.sum())
        assert own.county_n_black.iloc[0] == own.n_black.sum()
        assert own.d_black_white.nunique() == 1
        assert math.isclose(own.d_black_white.iloc[0], index[year, "black_white"], rel_tol=1e-9)
        both = own.dropna(subset=["n_black", "n_white"])
        exposure = (both.n_black * both.n_white / both.x_enrollment).sum() / own.n_black.sum()
        assert math.isclose(own.exp_black_white.iloc[0], exposure, rel_tol=1e-9)
        ratio = (own.n_white / own.x_enrollment) / (own.n_white.sum() / own.x_enrollment.sum())
        assert np.allclose(own.rr_white.dropna(), ratio.dropna())


def test_written_tables_are_read_back(spark, small_dir, tmp_path):
    out = str(tmp_path / "food")
    made = places.load_food_access(spark, small_dir, out)
    assert sorted(made.collect(), key=str) == sorted(spark.read.parquet(out).collect(), key=str)
    assert made.count() == places.food_access_dimension(spark, small_dir).count()
    with pytest.raises(Exception, match="(?i)already exists"):
        places.load_food_access(spark, small_dir, out)


def test_strict_contracts_save_offenders(spark, tmp_path):
    rows = [("a", 2020, 50.0), ("b", 2020, 140.0), ("c", 2020, None)]
    df = spark.createDataFrame(rows, "school string, year int, pct double")
    report = quality.contract_counts(df, "t", ["school", "year"], "year", (2016, 2025), ["pct"])
    out = str(tmp_path / "offenders")
    with pytest.raises(quality.ContractViolation, match="pct_domain"):
        quality.enforce_contracts(df, report, out, ["school", "year"], "year", (2016, 2025), ["pct"])
    assert [r.school for r in spark.read.parquet(out).collect()] == ["b"]


def test_coefficient_path_is_optimal(spark, small_dir):
    """At the minimum every slope of the loss lies within the penalty's bounds."""
    path = modeling.coefficient_path(spark, small_dir).filter(F.col("target") == "y_grad_4yr").toPandas()
    rows = enrichment.aligned_panel(spark, small_dir).filter("y_grad_4yr is not null").toPandas()
    features = sorted(path.feature.unique())
    x = rows[features].astype(float)
    x = x.fillna(x.median()).fillna(0.0).to_numpy()
    x, y = x - x.mean(axis=0), rows.y_grad_4yr.to_numpy() - rows.y_grad_4yr.mean()
    assert path[path.highlighted].feature.nunique() == 10
    for step in (0, 25, 49):
        own = path[path.step == step].set_index("feature").loc[features]
        alpha, ratio, b = own.alpha.iloc[0], own.l1_ratio.iloc[0], own.coefficient.to_numpy()
        slope = x.T @ (y - x @ b) / len(y) - alpha * (1 - ratio) * b
        bound = alpha * ratio
        tolerance = 1e-5 * (1 + x.std(axis=0))
        assert (np.abs(slope - bound * np.sign(b))[b != 0] <= tolerance[b != 0]).all()
        assert (np.abs(slope)[b == 0] <= (bound + tolerance)[b == 0]).all()


def test_every_raw_row_is_accounted_for(spark, small_dir, tmp_path):
    out = str(tmp_path / "dropped")
    found = panel.ingest_reconciliation(spark, small_dir, out).toPandas()
    raw = sum(spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in ("text_lines", "sheet_rows"))
    assert found.n_rows.sum() == raw and not found.duplicated(["source_file", "sheet", "status"]).any()
    assert spark.read.parquet(out).count() == found[found.status != "used"].n_rows.sum()
    used = found[found.status == "used"]
    general = used[~used.source_file.str.contains("assessment") & (
        used.sheet.isna() | used.sheet.str.lower().str.contains("general", na=False))]
    years = general.source_file.str.extract(r"([0-9]+)")[0].astype(int) % 100 + 2000
    typed = panel.ingest_workbooks(spark, small_dir).unionByName(panel.ingest_text_reports(spark, small_dir))
    assert general.groupby(years).n_rows.sum().to_dict() == {r.year: r["count"] for r in typed.groupBy("year").count().collect()}


def test_workbook_rows_are_shuffled_once(spark, capsys):
    headers = [("2019.xlsx", sheet, i, h) for sheet, names in (("General", ["RCDTS", "School Name"]), ("ELA", ["RCDTS", "% ELA"]))
               for i, h in enumerate(names)]
    rows = [("2019.xlsx", "General", 2, ["s1", "later"]), ("2019.xlsx", "General", 1, ["s1", "first"]),
            ("2019.xlsx", "ELA", 1, ["s1", "41.5"])]
    out = workbooks.ingest_workbooks(
        spark.createDataFrame(rows, "source_file string, sheet string, row_no int, cells array<string>"),
        spark.createDataFrame(headers, "source_file string, sheet string, col_no int, header string"))
    out.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(school_id") == 2
    assert [(r.school_id, r.year, r.school_name, r.y_ela_prof) for r in out.collect()] == [("s1", 2019, "first", 41.5)]


def test_row_status_reads_each_line_at_most_twice(spark, small_dir):
    """Splitting a line into its fields is most of the work, so it must not be repeated per step."""
    plan = text_line_status(Tables(spark, small_dir).text_lines)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("Relation [") <= 2


def test_feature_values_are_not_shuffled_to_fill_them(spark):
    values = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 5.0), ("b", None)], "feature string, v double")
    medians = spark.createDataFrame([("a", 3.0)], "feature string, median double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moments = modeling.filled_moments(values, medians)
        assert "SortMergeJoin" not in moments._jdf.queryExecution().executedPlan().toString()
        got = {r["feature"]: (r["mean"], r["sd"], r["median"]) for r in moments.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got["a"] == (3.0, pytest.approx(math.sqrt(8 / 3)), 3.0)
    assert got["b"] == (None, None, None)


def test_school_panel_is_kept_as_compressed_files(spark, small_dir):
    kept = panel.school_panel(spark, small_dir).inputFiles()
    assert kept and all(name.endswith(".parquet") for name in kept)


def test_lines_are_measured_without_splitting_them(spark):
    # Lines made up for the test; separators inside quotes do not count.
    lines = ["a;b;c", 'a;"b;c";d', "", ";;", 'é;"x', "one"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string") \
        .select(text_reports.field_count(F.col("line")).alias("n"), F.size(text_reports.split_fields(F.col("line"))).alias("size"))
    assert [r.n for r in rows.collect()] == [r["size"] for r in rows.collect()] == [3, 3, 1, 3, 2, 1]
