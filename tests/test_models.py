"""Tests for model accuracy on held-out data, absence of data leakage, and scoring from saved models."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tallymill.models import (
    METRICS,
    cancellation,
    completion,
    forecast,
    recommendations,
    scoring,
    segments,
)
from tallymill.specs import load_specification
from tallymill.storage.store import Store
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import (
    make_df,
    get_max_partition_share,
    read_rows,
    collect_sorted_rows,
    write_tables,
)

FACTS_WITH_TITLES_SQL = f"({load_specification('viewing_facts')}) JOIN ({load_specification('current_titles')}) USING (title_id)"


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def copy_tables_with_change(data_dir, output_dir, table, transform):
    """Copy the typed tables to `output_dir`, applying `transform` to each row of `table`."""
    tables = {
        name: read_rows(data_dir, name)
        for name in ("viewings", "titles", "members", "store_order_rows")
    }
    return write_tables(output_dir, **tables | {table: map(transform, tables[table])})


def split_titles_by_member(data_dir):
    """Return each member's watched titles, split into training (before November) and held-out periods."""
    sql = f"SELECT member_id, title_id, start_date >= '2024-11-01' AS later FROM {FACTS_WITH_TITLES_SQL}"
    splits = defaultdict(set), defaultdict(set)
    for row in run_sql(data_dir, sql).drop_null().to_pylist():
        splits[row["later"]][row["member_id"]].add(row["title_id"])
    return splits


def test_recommendations_outperform_popularity_baseline(spark, sample_data, tmp_path):
    result_df = recommendations.recommend_titles(spark, sample_data, tmp_path)
    seen, held_out = split_titles_by_member(sample_data)
    viewer_counts = Counter(title for titles in seen.values() for title in titles)
    most_viewed = sorted(
        viewer_counts, key=lambda title: (-viewer_counts[title], title)
    )
    baseline = {
        member: [t for t in most_viewed if t not in titles][:10]
        for member, titles in seen.items()
    }
    hits = {
        "model_hits": sum(
            row.title_id in held_out[row.member_id] for row in result_df.collect()
        ),
        "baseline_hits": sum(
            len(held_out[member].intersection(titles))
            for member, titles in baseline.items()
        ),
    }
    assert Store(spark, tmp_path).marks[METRICS] == hits
    assert hits["model_hits"] > hits["baseline_hits"]
    assert_tables_equal(
        recommendations.score_titles(spark, tmp_path).toArrow(), result_df.toArrow()
    )


@pytest.mark.parametrize("n", [2, 10])
def test_recommendations_match_brute_force_scoring_of_unseen_titles(
    large_spark, odd_data, tmp_path, n
):
    result_pdf = (
        recommendations.recommend_titles(large_spark, odd_data, tmp_path, n=n)
        .toPandas()
        .sort_values("rank")
    )
    seen, _ = split_titles_by_member(odd_data)
    candidate_rows = (
        Store(large_spark, tmp_path).read(recommendations.SHELVES).collect()
    )
    popularity = {row.title_id: row.appeal for row in candidate_rows if row.shelf == ""}
    genre_by_title = dict(
        zip(
            *run_sql(
                odd_data, f"SELECT title_id, main_genre FROM {FACTS_WITH_TITLES_SQL}"
            )
            .to_pydict()
            .values()
        )
    )

    def compute_score(seen_titles, title):
        same_genre = {
            other
            for other in popularity
            if genre_by_title[other] == genre_by_title[title]
        }
        genre_affinity = (
            len(same_genre & seen_titles) / sum(map(popularity.get, same_genre))
            if genre_by_title[title]
            else 0
        )
        return popularity[title] * (
            genre_affinity + recommendations.PRIOR_TITLES / sum(popularity.values())
        )

    assert set(result_pdf.member_id) <= set(seen)
    for member, titles in seen.items():
        member_pdf = result_pdf[result_pdf.member_id == member]
        top_scores = sorted(
            (compute_score(titles, title) for title in popularity.keys() - titles),
            reverse=True,
        )[:n]
        assert (
            list(member_pdf.score)
            == pytest.approx(top_scores)
            == [compute_score(titles, title) for title in member_pdf.title_id]
        )
        assert list(member_pdf["rank"]) == list(
            range(1, len(top_scores) + 1)
        ) and titles.isdisjoint(member_pdf.title_id)


def test_completion_model_meets_auc_and_calibration_thresholds(
    spark, sample_data, tmp_path
):
    predictions = completion.predict_completion(spark, sample_data, tmp_path).toArrow()
    predictions_pdf = predictions.to_pandas()
    auc = area_under_roc(predictions_pdf.probability, predictions_pdf.completed)
    assert (
        auc >= 0.66
        and abs(predictions_pdf.probability.mean() - predictions_pdf.completed.mean())
        <= 0.05
    )
    assert Store(spark, tmp_path).marks[METRICS]["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    scores = scoring.score_completion(spark, sample_data, model=tmp_path).toArrow()
    assert scores.num_rows == len(
        {row["viewing_id"] for row in read_rows(sample_data, "viewings")}
    )
    assert_tables_equal(
        scores.join(predictions, "viewing_id", join_type="left semi"),
        predictions.drop_columns("completed"),
    )


def test_score_completion_applies_coefficient_table(spark, tmp_path):
    coefficients = [
        {"feature": "intercept", "weight": 9.0},
        {"feature": "intercept", "weight": -1.0},
        {"feature": "runtime_minutes", "weight": 0.01},
        {"feature": "main_genre", "level": "NULL ", "weight": 2.0},
        {"feature": "member_id", "member_id": 404, "weight": 1.0},
        {"feature": "title_id", "title_id": 1, "weight": 5.0},
        {"feature": "title_id", "title_id": 1, "weight": float("nan")},
    ]
    data_dir = write_tables(
        tmp_path,
        completion_model=[
            coefficient | {"record_no": i} for i, coefficient in enumerate(coefficients)
        ],
        titles=[
            {
                "record_no": 1,
                "title_id": 1,
                "main_genre": " NULL",
                "runtime_minutes": 100,
            }
        ],
        viewings=[
            {"viewing_id": 1, "title_id": 1, "loaded_at": datetime(2024, 1, 1)},
            {"viewing_id": 2, "member_id": 404, "loaded_at": datetime(2024, 1, 1)},
        ],
    )
    assert collect_sorted_rows(scoring.score_completion(spark, data_dir)) == [
        (1, pytest.approx(1 / (1 + np.exp(-2)))),
        (2, 0.5),
    ]
    with pytest.raises(FileNotFoundError):
        scoring.score_completion(spark, data_dir, model=tmp_path / "missing")


def test_cancellation_model_meets_auc_threshold(spark, sample_data, tmp_path):
    predictions = cancellation.predict_cancellation(
        spark, sample_data, tmp_path
    ).toArrow()
    held_out_pdf = predictions.to_pandas().query("held_out").dropna()
    auc = area_under_roc(held_out_pdf.risk, held_out_pdf.cancelled.astype(bool))
    assert auc >= 0.70
    assert Store(spark, tmp_path).marks[METRICS]["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    assert_tables_equal(
        cancellation.score_cancellation(spark, sample_data, model=tmp_path).toArrow(),
        predictions,
    )


def test_forecast_outperforms_mean_baseline(spark, larger_sample_data, tmp_path):
    forecast_pdf = forecast.forecast_category_sales(
        spark, larger_sample_data, tmp_path
    ).toPandas()
    rows = read_rows(larger_sample_data, "store_order_rows")
    sales_pdf = pd.DataFrame(rows, columns=["category", "order_date", "sales"]).dropna()
    sales_pdf = sales_pdf.assign(
        category=sales_pdf.category.str.strip().str.lower(),
        sales=sales_pdf.sales.astype(float),
    )
    last_year_pdf = sales_pdf[
        sales_pdf.order_date.between(date(2023, 10, 2), date(2024, 9, 30))
    ]
    baseline = forecast_pdf.category.map(
        last_year_pdf.groupby("category").sales.sum() / 365
    )
    errors = {
        "forecast_squared_error": (
            (forecast_pdf.forecast_sales - forecast_pdf.actual_sales) ** 2
        ).sum(),
        "baseline_squared_error": ((baseline - forecast_pdf.actual_sales) ** 2).sum(),
    }
    assert len(forecast_pdf) == 92 * sales_pdf.category.nunique()
    assert forecast_pdf.actual_sales.sum() == pytest.approx(
        sales_pdf[sales_pdf.order_date >= date(2024, 10, 1)].sales.sum()
    )
    assert errors["forecast_squared_error"] <= 0.75 * errors["baseline_squared_error"]
    assert Store(spark, tmp_path).marks[METRICS] == pytest.approx(errors)


def write_daily_sales(output_dir, sales_fn):
    """Write four years of daily sales for one category; `sales_fn` maps elapsed years to the day's sales."""
    days = enumerate(pd.date_range("2021-01-01", "2024-12-31").date)
    rows = [
        {"category": "a", "order_date": day, "sales": round(sales_fn(i / 365))}
        for i, day in days
    ]
    return write_tables(output_dir, store_order_rows=rows)


@pytest.mark.parametrize("growth", [2.0, 0.4])
def test_forecast_tracks_exponential_growth_and_decline(spark, tmp_path, growth):
    data_dir = write_daily_sales(tmp_path, lambda years: 1e5 * growth**years)
    forecast.forecast_category_sales(spark, data_dir, tmp_path / "store")
    errors = Store(spark, tmp_path / "store").marks[METRICS]
    assert errors["forecast_squared_error"] <= 0.01 * errors["baseline_squared_error"]


def test_forecast_uses_earliest_training_data(spark, tmp_path):
    def compute_forecast_total(early_level):
        def compute_daily_sales(years):
            return (early_level if years < 0.2 else 100) + 30 * np.sin(1000 * years)

        forecast_df = forecast.forecast_category_sales(
            spark, write_daily_sales(tmp_path / str(early_level), compute_daily_sales)
        )
        return forecast_df.toPandas().forecast_sales.sum()

    assert compute_forecast_total(70) > 1.01 * compute_forecast_total(100)


def test_forecast_is_robust_to_single_outlier(spark, tmp_path):
    days = pd.date_range("2022-01-01", "2024-09-30").date
    rows = [
        {"row_id": 1, "category": "a", "order_date": day, "sales": 10} for day in days
    ]
    outlier = rows[0] | {"order_date": date(2023, 11, 4), "sales": 5000}
    forecast_pdf = forecast.forecast_category_sales(
        spark, write_tables(tmp_path, store_order_rows=[*rows, outlier])
    ).toPandas()
    assert list(forecast_pdf.forecast_sales) == pytest.approx([10] * 92, rel=0.1)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_segments_are_compact_and_centroids_are_saved(
    request, either_spark, data, tmp_path
):
    data = request.getfixturevalue(data)
    result_pdf = (
        segments.member_taste_segments(either_spark, data, tmp_path)
        .toPandas()
        .set_index("member_id")
        .sort_index()
    )
    viewings_pdf = (
        run_sql(data, f"SELECT member_id, main_genre FROM {FACTS_WITH_TITLES_SQL}")
        .drop_null()
        .to_pandas()
    )
    genre_shares = pd.crosstab(
        viewings_pdf.member_id, viewings_pdf.main_genre, normalize="index"
    )
    centroids = genre_shares.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        genre_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert result_pdf.viewings.to_dict() == Counter(viewings_pdf.member_id) and set(
        result_pdf.segment
    ) <= set(range(8))
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(
            genre_shares - centroids.loc[result_pdf.segment].to_numpy(), axis=1
        ),
    )
    assert np.mean(result_pdf.distance <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (result_pdf.distance**2).sum() <= 0.75 * (
        (genre_shares - genre_shares.mean()) ** 2
    ).to_numpy().sum()
    store = Store(either_spark, tmp_path)
    saved_centroids = (
        store.read(segments.CENTRES)
        .toPandas()
        .pivot(index="segment", columns="main_genre", values="share")
    )
    assert np.allclose(saved_centroids.fillna(0), centroids)
    assert dict(
        collect_sorted_rows(store.read(segments.SEGMENTS), "segment", "members")
    ) == Counter(result_pdf.segment)


def test_segments_handle_high_cardinality_genres(spark, tmp_path):
    titles = [
        {"record_no": i, "title_id": i, "main_genre": f"genre {i}"} for i in range(5000)
    ]
    member_title_pairs = [(i % 500, title) for i in range(5000) for title in (i, i % 2)]
    data_dir = write_tables(
        tmp_path,
        titles=titles,
        viewings=[{"member_id": m, "title_id": t} for m, t in member_title_pairs],
    )
    result_df = segments.member_taste_segments(spark, data_dir, tmp_path / "store", k=2)
    assert (
        result_df.count() == 500
        and len(
            set(collect_sorted_rows(result_df.selectExpr("member_id % 2", "segment")))
        )
        == 2
    )
    assert Store(spark, tmp_path / "store").read(segments.CENTRES).count() == 5000


def test_explode_slot_ranges_distributes_skewed_member_across_partitions(spark):
    ranges_df = make_df(
        spark,
        [(1, 5, 200_004), (2, 7, 9)],
        member_id="bigint",
        first="bigint",
        slot="bigint",
    )
    slots_df = recommendations.explode_slot_ranges(ranges_df)
    assert (
        slots_df.select("member_id", "slot").distinct().count()
        == slots_df.count()
        == 200_003
    )
    assert get_max_partition_share(slots_df) < 0.25


def _in_november(row):
    return row["start_date_id"] in ("20241115", "20241230")


HELD_OUT_CHANGES = {
    recommendations.recommend_titles: ("viewings", _in_november, {"title_id": 5}, ()),
    completion.predict_completion: (
        "viewings",
        _in_november,
        {"is_complete": "1", "watch_seconds": 1},
        ["completed"],
    ),
    cancellation.predict_cancellation: (
        "members",
        lambda row: row["member_id"] is not None and row["member_id"] % 5 == 0,
        {"status": "cancelled"},
        ["cancelled"],
    ),
    forecast.forecast_category_sales: (
        "store_order_rows",
        lambda row: (row["order_date"] or date.min) >= date(2024, 10, 1),
        {"sales": 999, "category": "new"},
        ["actual_sales"],
    ),
}


@pytest.mark.parametrize("job", HELD_OUT_CHANGES, ids=lambda job: job.__name__)
def test_held_out_rows_do_not_leak_into_predictions(spark, odd_data, tmp_path, job):
    table, is_held_out, overrides, label_cols = HELD_OUT_CHANGES[job]
    modified_dir = copy_tables_with_change(
        odd_data,
        tmp_path,
        table,
        lambda row: row | overrides if is_held_out(row) else row,
    )
    before, after = (
        job(spark, data_dir).drop(*label_cols).toArrow()
        for data_dir in (odd_data, modified_dir)
    )
    assert before.drop_null().num_rows == before.num_rows > 0
    assert_tables_equal(after, before)


@pytest.mark.parametrize(
    "job",
    [*HELD_OUT_CHANGES, segments.member_taste_segments],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
