"""Test each report against a small example computed by hand from its requirements, independently of its SQL."""

from __future__ import annotations

import sys
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymill import catalog
from tests.tables import (
    make_customer_line,
    make_line_rows,
    make_order_line,
    collect_sorted_rows,
    make_sale_line,
    write_tables,
)

SECONDS_PER_HOUR = 3600.0
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, adding a sequential ``record_no``."""
    return [
        dict(zip(columns.split(), row, strict=True), record_no=i)
        for i, row in enumerate(rows)
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str,
        expected: list[tuple],
        options: dict | None = None,
        **tables: list[dict],
    ) -> None:
        actual = collect_sorted_rows(
            catalog.QUERIES[query_name](
                spark, write_tables(tmp_path, **tables), **(options or {})
            )
        )
        assert actual == [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in expected
        ]

    return assert_query_result


def test_top_words_per_file(check):
    files = {"a": ["Zebra zebra! mango", "apple cat"], "b": ["man-go"], "c": ["tiny"]}
    expected = [
        ("a", 1, "zebra", 2, 1),
        ("a", 2, "apple", 1, 1),
        ("b", 1, "mango", 1, 2),
    ]
    check("top_words_per_file", expected, {"n": 2}, corpus_lines=make_line_rows(files))


def test_customer_order_summary(check):
    customers = [
        make_customer_line(c_name="Old"),
        make_customer_line(c_name="New"),
        make_customer_line(c_custkey=2, c_name=""),
    ]
    orders = [
        make_order_line(o_custkey="01", o_totalprice="2.5"),
        make_order_line(o_totalprice="n/a", o_orderdate="2023-02-30"),
        make_order_line(o_custkey=9),
    ]
    expected = [(1, "New", 2, 2.5, date(2023, 1, 2)), (2, "", 0, 0.0, None)]
    lines = make_line_rows({"customers": customers, "orders": orders})
    check("customer_order_summary", expected, order_tbl_lines=lines)


def test_comment_words_by_segment(check):
    customers = [
        make_customer_line(c_mktsegment="OLD"),
        make_customer_line(c_mktsegment=""),
    ]
    orders = [make_order_line(o_comment="Quick, quick final ones")] * 2 + [
        make_order_line(o_custkey=9, o_comment="final")
    ]
    lines = make_line_rows({"customers": customers, "orders": orders})
    check(
        "comment_words_by_segment",
        [("", 1, "quick", 4), ("", 2, "final", 2)],
        order_tbl_lines=lines,
    )


def test_sales_rollup(check):
    rows = table(
        "order_id order_date region state category sales profit",
        ("o", JANUARY, "N", "Ys", "Toys", 5, 1),
        (" o", FEBRUARY, "N ", "Ys", None, -2, None),
    )
    expected = [
        (0, None, None, None, None, 1, 3.0, 1.0),
        (1, 2024, None, None, None, 1, 3.0, 1.0),
        (2, 2024, "N", None, None, 1, 3.0, 1.0),
        (3, 2024, "N", "Ys", None, 1, 3.0, 1.0),
        (4, 2024, "N", "Ys", None, 1, -2.0, 0.0),
        (4, 2024, "N", "Ys", "Toys", 1, 5.0, 1.0),
    ]
    check("sales_rollup", expected, store_order_rows=rows)


def test_top_products_per_state(check):
    sales = [
        ("a", 9, 2),
        ("a ", -10, None),
        ("b", 3, None),
        ("C", 3, 1),
        ("d", -1, 1),
        ("e", None, 50),
    ]
    rows = table(
        "state category product_id sales profit",
        *(("Ys", "Toys", *sale) for sale in sales),
    )
    expected = [
        ("Ys", "Toys", *ranked_row)
        for ranked_row in [(1, "C", 3.0, 1.0), (2, "b", 3.0, 0.0), (3, "a", -1.0, 2.0)]
    ]
    check("top_products_per_state", expected, store_order_rows=rows)


def test_moving_category_sales(check):
    days = [date(2023, 1, 3), date(2023, 12, 26), date(2023, 12, 27), date(2024, 1, 2)]
    rows = table("order_date category sales", *zip(days, "aaaa", [1, 10, 100, 1000]))
    totals = [
        (1, 1, 1, None),
        (10, 10, 11, None),
        (100, 110, 111, None),
        (1000, 1100, 1000, 1),
    ]
    check(
        "moving_category_sales",
        [(day, "a", *sums) for day, sums in zip(days, totals)],
        store_order_rows=rows,
    )


def test_shipping_delays(check):
    ship_dates = ["1/1/24", "1/2/24", "1/3/24", "1/10/24", "12/31/23", "soon"]
    rows = table(
        "ship_mode order_date ship_date",
        *(("Air", JANUARY, ship_date) for ship_date in ship_dates),
    )
    check("shipping_delays", [("Air", None, 4, 3.0, 1, 9, 9)], store_order_rows=rows)


def test_products_bought_together(check):
    baskets = ["ab", "abb", "abc", "ac", "d"]
    rows = table(
        "order_id product_id",
        *((str(i), item) for i, basket in enumerate(baskets) for item in basket),
    )
    check(
        "products_bought_together",
        [("a", "b", 3, 4, 3, 3 * 5 / (4 * 3))],
        store_order_rows=rows,
    )


def test_frequent_sub_category_sets(check):
    baskets = ["bac"] * 4 + ["abb"] + ["a"] * 5
    rows = table(
        "order_id sub_category",
        *((str(i), item) for i, basket in enumerate(baskets) for item in basket),
    )
    expected = [("a", 1, 10, 1.0), ("a|b", 2, 5, 0.5), ("b", 1, 5, 0.5)]
    check("frequent_sub_category_sets", expected, store_order_rows=rows)


def test_plain_split_profit_drift(check):
    """A quoted comma in the product name makes a naive CSV split read the discount as the profit."""
    lines = [
        make_sale_line(
            customer_name="Al", product_name='"a,b"', discount="0.2", profit=7
        ),
        make_sale_line(),
    ]
    check(
        "plain_split_profit_drift",
        [("Al", 1, 1, 7.0, 0.2)],
        retail_csv_lines=make_line_rows({"a": lines}),
    )


def test_discount_margin_model(check):
    discount = Decimal("0.5")
    declining_margin_sales = [
        ("a", 0, 10, 4),
        ("a", discount, 10, -6),
        ("a", discount, 0, 99),
    ]
    sales = [
        *declining_margin_sales,
        ("b", 0, 1, 0),
        ("b", discount, 1, 1),
        ("c", 0, 1, 1),
    ]
    rows = table("sub_category discount sales profit", *sales)
    check(
        "discount_margin_model",
        [("a", 2, 0.4, -2.0, 0.2), ("b", 2, 0.0, 2.0, None)],
        store_order_rows=rows,
    )


def test_top_titles_per_country(check):
    viewing_rows = [
        (1, 1, 3 * SECONDS_PER_HOUR),
        (2, 1, SECONDS_PER_HOUR),
        (3, 1, -SECONDS_PER_HOUR),
        (9, 1, 9 * SECONDS_PER_HOUR),
        (2, 2, 9 * SECONDS_PER_HOUR),
    ]
    check(
        "top_titles_per_country",
        [("Ys", 1, 1, "New", 3.0, 75.0)],
        {"n": 1},
        viewings=table("title_id location_id watch_seconds", *viewing_rows),
        titles=table("title_id title_name", (1, "Old"), (1, "New"), (2, "B"), (3, "C")),
        locations=table("location_id country", (1, "Ys"), (2, None)),
    )


def test_weekly_title_chart(check):
    viewing_rows = [
        (2, "20240101", SECONDS_PER_HOUR),
        (1, "20240107", SECONDS_PER_HOUR),
        (2, "20240108", SECONDS_PER_HOUR),
        (1, "20240115", SECONDS_PER_HOUR),
    ]
    expected = [
        (JANUARY, 1, 1, 1.0, None, 1),
        (JANUARY, 2, 2, 1.0, None, 1),
        (date(2024, 1, 8), 1, 2, 1.0, 2, 2),
        (date(2024, 1, 15), 1, 1, 1.0, None, 2),
    ]
    viewings = table("title_id start_date_id watch_seconds", *viewing_rows)
    check(
        "weekly_title_chart",
        expected,
        viewings=viewings,
        titles=table("title_id", (1,), (1,), (2,)),
    )


def test_hours_by_any_genre(check):
    check(
        "hours_by_any_genre",
        [("Crime", 2, 5.0, 3.0), ("Drama", 1, 4.0, 2.0)],
        viewings=table(
            "title_id watch_seconds",
            (1, 4 * SECONDS_PER_HOUR),
            (2, SECONDS_PER_HOUR),
            (2, float("nan")),
        ),
        titles=table(
            "title_id main_genre secondary_genres",
            (1, "Drama", " Crime,Drama,null,"),
            (2, "NULL", "Crime"),
        ),
    )


def test_title_launch_performance(check):
    viewing_rows = [
        (1, "20231231"),
        (1, "20240107"),
        (1, "20240108"),
        (2, "20240128"),
        (3, "20240129"),
    ]
    check(
        "title_launch_performance",
        [(1, JANUARY, 1.0, 3.0, 2, 1)],
        viewings=table(
            "title_id member_id start_date_id watch_seconds",
            *((1, *row, SECONDS_PER_HOUR) for row in viewing_rows),
        ),
        titles=table("title_id added_date", (1, FEBRUARY), (1, JANUARY), (2, JANUARY)),
    )


def test_catalogue_concentration(check):
    check(
        "catalogue_concentration",
        [(1, 3, 2.0, 50.0), (2, 1, 1.0, 75.0), (3, 2, 1.0, 100.0)],
        viewings=table(
            "title_id watch_seconds",
            (2, SECONDS_PER_HOUR),
            (1, SECONDS_PER_HOUR),
            (3, SECONDS_PER_HOUR),
            (3, SECONDS_PER_HOUR),
            (4, 0),
            (9, SECONDS_PER_HOUR),
        ),
        titles=table("title_id", (1,), (2,), (2,), (3,), (4,)),
    )


def test_co_viewed_titles(check):
    viewers_by_title = {1: [1, 2, 3, 3, 4], 2: [1, 2, 3], 3: [2, 3, 4, 5, None]}
    viewings = table(
        "title_id member_id",
        *(
            (title_id, member_id)
            for title_id in viewers_by_title
            for member_id in viewers_by_title[title_id]
        ),
    )
    expected = [
        (1, 1, 2, 3, 3 / 4),
        (1, 2, 3, 3, 3 / 5),
        (2, 1, 1, 3, 3 / 4),
        (3, 1, 1, 3, 3 / 5),
    ]
    check("co_viewed_titles", expected, viewings=viewings)


def test_film_cost_ratings(check):
    title_rows = [
        (19, " FILM", 2),
        (20, "film", None),
        (2**31, "Film", 5),
        (1, "Film", 0),
        (2, "Series", 9),
    ]
    check(
        "film_cost_ratings",
        [
            (1, 19, 100.0, 1e6, 1e4, 4),
            (2, 20, 200.0, 50e6, 25e4, 2),
            (3, 2**31, 0.0, 30e6, sys.float_info.max, 1),
        ],
        viewings=table(
            "title_id watch_seconds",
            (19, 100 * SECONDS_PER_HOUR),
            (20, 200 * SECONDS_PER_HOUR),
        ),
        titles=table("title_id content_type runtime_minutes", *title_rows),
    )


def test_original_vs_licensed_cost(check):
    title_rows = [
        (1, "Film", "Drama", " 1", 2),
        (50, "Film", "Drama", "1", 3),
        (20, "Film", "null", "yes", 4),
    ]
    check(
        "original_vs_licensed_cost",
        [(None, "unknown", 1, 3e6, 0.0, None), ("Drama", "original", 2, 4e6, 8.0, 5e5)],
        viewings=table("title_id watch_seconds", (1, 8 * SECONDS_PER_HOUR)),
        titles=table(
            "title_id content_type main_genre is_original runtime_minutes", *title_rows
        ),
    )


def test_viewing_cost_by_local_hour(check):
    viewing_rows = [
        (1, 23, SECONDS_PER_HOUR, 2),
        (1, 24, SECONDS_PER_HOUR, 2),
        (2, 2, None, None),
        (3, 2, SECONDS_PER_HOUR, 2),
    ]
    check(
        "viewing_cost_by_local_hour",
        [(None, 22, 1, 0.0, 0.0), ("East", 4, 1, 1.0, 2.0)],
        viewings=table(
            "location_id start_hour_id watch_seconds viewing_cost", *viewing_rows
        ),
        locations=table(
            "location_id region utc_offset",
            (1, "East", "+05:30"),
            (2, None, " -03:30"),
            (3, None, "+5"),
        ),
    )


def test_hours_by_plan_at_time(check):
    member_rows = [
        (1, "Basic", datetime(2024, 1, 1, 5)),
        (1, "Gold", datetime(2024, 1, 1, 6, 0, 1)),
    ]
    viewing_rows = [(1, "20240101", hour, SECONDS_PER_HOUR, 2) for hour in (4, 5, 6, 7)]
    check(
        "hours_by_plan_at_time",
        [
            (JANUARY, None, 1, 1.0, 2.0),
            (JANUARY, "Basic", 2, 2.0, 4.0),
            (JANUARY, "Gold", 1, 1.0, 2.0),
        ],
        viewings=table(
            "member_id start_date_id start_hour_id watch_seconds viewing_cost",
            *viewing_rows,
        ),
        members=table("member_id plan loaded_at", *member_rows),
    )


def test_peak_concurrent_viewings(check):
    sessions = [
        ("20240101", 22, SECONDS_PER_HOUR),
        ("20240101", 23, SECONDS_PER_HOUR + 1),
        ("20240101", 23, 1e300),
        ("20240102", 9, 1.0),
    ]
    rows = [
        (viewing_id, datetime(2024, 1, 3), *session)
        for viewing_id, session in enumerate(sessions)
    ]
    viewings = table(
        "viewing_id loaded_at start_date_id start_hour_id watch_seconds", *rows
    )
    expected = [(None, JANUARY, 3, 2, 23), (None, date(2024, 1, 2), 1, 2, 0)]
    check("peak_concurrent_viewings", expected, viewings=viewings)


def test_cohort_retention(check):
    check(
        "cohort_retention",
        [(JANUARY, 1, 2, 1, 50.0)],
        viewings=table(
            "member_id start_date_id",
            (1, "20231231"),
            (1, "20240201"),
            (1, "20240229"),
            (3, "20240201"),
        ),
        members=table(
            "member_id signup_date",
            (1, date(2024, 1, 31)),
            (2, JANUARY),
            (3, JANUARY),
            (3, None),
        ),
    )


def test_first_viewing_per_pair(check):
    versions = [(7, 1, "1"), (5, 3, " 1"), (5, 2, "true"), (5, 2, "true")]
    rows = [
        (1, member_id, viewing_id, datetime(2024, 1, day), is_complete)
        for viewing_id, day, is_complete in versions
        for member_id in (2, None)
    ]
    viewings = table("title_id member_id viewing_id loaded_at is_complete", *rows)
    check("first_viewing_per_pair", [(1, 2, 5, False, True, 2)], viewings=viewings)


def test_completion_cube(check):
    metrics_by_plan = [
        (None, 1, 4, 2, 25.0),
        ("Basic", 1, 2, 1, 50.0),
        ("Gold", 0, 2, 1, 0.0),
    ]
    check(
        "completion_cube",
        [
            (genre, country, *plan_metrics)
            for genre in (None, "Drama")
            for country in (None, "Ys")
            for plan_metrics in metrics_by_plan
        ],
        viewings=table(
            "title_id member_id is_complete",
            (1, 1, "1"),
            (1, 1, "0"),
            (1, 2, None),
            (1, 2, "01"),
            (1, 3, "1"),
        ),
        titles=table("title_id main_genre", (1, "Drama")),
        members=table(
            "member_id country plan",
            (1, "Ys", "Basic"),
            (2, " Ys", "Gold"),
            (3, "Ys", "NULL"),
        ),
    )


def test_member_viewing_profile(check):
    viewing_rows = [
        (1, "20240228", "1"),
        (2, "20240229", "0"),
        (9, "20240302", "0"),
        (None, "20240230", "0"),
    ]
    check(
        "member_viewing_profile",
        [
            (1, 4, 3, 4.0, 25.0, date(2024, 3, 2), 2, "Crime"),
            (2, 0, 0, 0.0, None, None, 0, None),
        ],
        viewings=table(
            "member_id watch_seconds title_id start_date_id is_complete",
            *((1, SECONDS_PER_HOUR, *row) for row in viewing_rows),
        ),
        titles=table("title_id main_genre", (1, "Drama"), (2, "Crime")),
        members=table("member_id", (1,), (1,), (2,)),
    )


def test_viewing_abroad(check):
    member_locations = [(1, 2), (1, 2), (2, 2), (1, 1), (3, 2), (1, 9)]
    check(
        "viewing_abroad",
        [("Ys", "Mu", 2, 3, 3.0)],
        viewings=table(
            "member_id location_id watch_seconds",
            *((*row, SECONDS_PER_HOUR) for row in member_locations),
        ),
        members=table(
            "member_id country", (1, "Ys"), (2, "Mu"), (2, " Ys"), (3, "NULL")
        ),
        locations=table("location_id country", (1, "Ys"), (2, "Mu")),
    )


def test_plan_changes(check):
    plan_history = [
        (1, "Basic", 1),
        (1, "NULL", 1),
        (1, "Basic ", 1),
        (2, "Gold", 1),
        (1, "Gold", 2),
    ]
    members = table(
        "member_id plan loaded_at",
        *((*row, datetime(2024, month, 9)) for *row, month in plan_history),
    )
    check("plan_changes", [(FEBRUARY, "Basic", "Gold", 1)], members=members)


def test_unmatched_viewing_keys(check):
    first_loaded_at = datetime(2024, 1, 1)
    second_loaded_at = datetime(2024, 1, 2)
    check(
        "unmatched_viewing_keys",
        [
            ("members", None, 1, 2.0, second_loaded_at),
            ("titles", 9, 2, 3.0, first_loaded_at),
        ],
        viewings=table(
            "title_id member_id location_id watch_seconds loaded_at",
            (9, None, 1, 2 * SECONDS_PER_HOUR, second_loaded_at),
            (9, 1, 1, SECONDS_PER_HOUR, first_loaded_at),
        ),
        members=table("member_id", (1,), (None,)),
        locations=table("location_id", (1,)),
    )


def test_delivery_quality(check):
    on_time_row = 1, datetime(2024, 1, 3), 0, SECONDS_PER_HOUR
    versions = [
        on_time_row,
        on_time_row,
        (2, datetime(2024, 1, 9), 24, SECONDS_PER_HOUR),
        (1, datetime(2024, 2, 1), 0, 3 * SECONDS_PER_HOUR),
    ]
    viewing_rows = [(*version, "20240101") for version in versions]
    viewings = table(
        "viewing_id loaded_at start_hour_id watch_seconds start_date_id", *viewing_rows
    )
    check(
        "delivery_quality",
        [(JANUARY, 3, 1, 0, 0.0, 0, 1), (FEBRUARY, 1, 0, 1, 2.0, 1, 0)],
        viewings=viewings,
    )


def test_member_data_issues(check):
    loaded_at = datetime(2024, 1, 9)
    members = table(
        "member_id country plan age age_band tenure_months signup_date loaded_at",
        (1, None, None, -1, "50+", -1, FEBRUARY, loaded_at),
        (1, "Ys", "Gold", 24, "18-24", 0, JANUARY, loaded_at),
        (2, "null", "Gold", 25, "18-24", 1, FEBRUARY, loaded_at),
        (3, "Ys", " ", 999, None, -3, None, loaded_at),
    )
    issues_by_member = {
        2: ["age outside its band", "no country", "signup after delivery"],
        3: ["impossible age", "impossible tenure", "no plan"],
    }
    check(
        "member_data_issues",
        [
            (member_id, issue)
            for member_id in issues_by_member
            for issue in issues_by_member[member_id]
        ],
        members=members,
    )
