"""Steps that keep the work and memory of a task small as tables grow."""

from ledgerline.operators import ranking, sampling
from ledgerline.operators.baskets import baskets
from ledgerline.plans import recommendations
from ledgerline.plans.common import clean_tables
from ledgerline.sources import files


def test_recommendations_do_not_depend_on_the_size_of_the_catalogue(spark, data_root, monkeypatch):
    t = clean_tables(spark, f"{data_root}/sf0.001")
    few = recommendations.product_recommendations(t).collect()
    monkeypatch.setattr(recommendations, "MATRIX_PRODUCTS", 0)
    assert few and sorted(few) == sorted(recommendations.product_recommendations(t).collect())


def test_baskets_take_one_aggregation(spark, data_root):
    t = clean_tables(spark, f"{data_root}/sf0.001")
    plan = baskets(t)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_large_csv_output_becomes_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_RECORDS", 2)
    files.csv_sink(spark.range(5).coalesce(1), f"{tmp_path}/numbers")
    assert len(list(tmp_path.glob("numbers/*.csv"))) == 3
    assert sorted(r.id for r in files.csv_scan_inferred(spark, f"{tmp_path}/numbers").collect()) == [*range(5)]


def test_large_samples_rank_only_rows_that_can_be_drawn(spark, monkeypatch):
    rows, ranked = spark.range(10_000), []
    want = {r.id for r in sampling.sample_exact(rows, "id", 1_000).collect()}
    positions = ranking.global_positions
    monkeypatch.setattr(sampling, "TOP_N_LIMIT", 0)
    monkeypatch.setattr(ranking, "global_positions", lambda df, *a: ranked.append(df.count()) or positions(df, *a))
    assert {r.id for r in sampling.sample_exact(rows, "id", 1_000).collect()} == want
    assert 1_000 <= ranked[0] < 1_500
