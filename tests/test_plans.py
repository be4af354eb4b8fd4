"""Analyses whose results have no DuckDB statement, checked by direct computation or round trip."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from pyspark.sql import functions as F

from tally.plans import card, ev, hotel, retail
from tests.test_statistics import _direct_histogram


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_parking_histogram_matches_direct_computation(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hotel_bookings AS SELECT * FROM read_parquet('{root}/hotel_bookings.parquet')")
    values = [
        r[0]
        for r in con.execute(
            hotel._CLEANED_CTE
            + "SELECT required_car_parking_spaces FROM cleaned WHERE required_car_parking_spaces IS NOT NULL"
        ).fetchall()
    ]
    want = _direct_histogram(values, 10)
    got = [tuple(r) for r in hotel.parking_distribution(spark, root).collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g[3] == w[3]
        assert g[1] == pytest.approx(w[1]) and g[2] == pytest.approx(w[2])
        assert (g[4] is None) == (w[4] is None)
        if w[4] is not None:
            assert g[4] == pytest.approx(w[4], rel=1e-9, abs=1e-300)


def test_hotel_cleaning_twice_gives_the_same_rows(spark, odd):
    once = hotel.cleaned(spark, odd)
    twice = hotel.clean_rows(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_retail_cleaning_twice_gives_the_same_rows(spark, odd):
    once = retail.cleaned(spark, odd)
    twice = retail.clean_lines(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_hotel_clean_writes_step_reports(spark, odd, scratch_dir):
    table = hotel.clean(spark, odd, out=f"{scratch_dir}/hotel")
    steps = {r["step"]: r for r in spark.read.parquet(f"{scratch_dir}/hotel/steps").collect()}
    raw_rows = hotel.raw(spark, odd).count()
    assert steps["fill gaps"]["rows_before"] == raw_rows
    assert steps["drop guestless"]["rows_after"] == table.count()
    dups = spark.read.parquet(f"{scratch_dir}/hotel/duplicates").collect()[0]["duplicate_rows"]
    assert dups == steps["remove repeats"]["removed"]
    assert hotel.duplicates_after_fill(spark, odd).collect()[0][0] == dups


def test_filing_load_quarantines_every_undated_filing(spark, odd, scratch_dir):
    out = f"{scratch_dir}/ev"
    states = ev.load_filings(spark, odd, out=out)
    quarantine = spark.read.parquet(f"{out}/filings_quarantine")
    undated = {r["table_name"]: r["total"] for r in ev.calendar_orphans(spark, odd).groupBy("table_name").agg(F.sum("n").alias("total")).collect()}
    held = {r["table_name"]: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    assert held == undated
    assert set(r["reason"] for r in quarantine.collect()) <= {"date not in calendar", "date missing"}
    makers = spark.read.parquet(f"{out}/maker_filings")
    assert makers.count() + held.get("sales_by_makers", 0) == spark.read.parquet(f"{odd}/sales_by_makers.parquet").count()
    assert states.count() + held.get("sales_by_state", 0) == spark.read.parquet(f"{odd}/sales_by_state.parquet").count()


def test_customer_load_reports_long_age_groups_and_key_problems(spark, odd, scratch_dir):
    out = f"{scratch_dir}/card"
    table = card.load_customers(spark, odd, out=out)
    raw = spark.read.parquet(f"{odd}/card_customers.parquet")
    assert table.count() == raw.count()
    long_values = raw.filter(F.char_length("age_group") > 10).count()
    rejects = spark.read.parquet(f"{out}/customers_rejects")
    assert rejects.filter((F.col("column_name") == "age_group") & (F.col("reason") == "length")).count() == long_values
    assert table.filter(F.char_length("age_group") > 10).count() == 0
    audit = spark.read.parquet(f"{out}/customers_key_audit")
    assert audit.count() == card.customer_key_audit(spark, odd).count()


def test_retail_load_writes_profile_and_all_lines(spark, odd, scratch_dir):
    out = f"{scratch_dir}/retail"
    lines = retail.load(spark, odd, out=out)
    assert lines.count() == retail.combined(spark, odd).count()
    profile = spark.read.parquet(f"{out}/lines_profile")
    assert profile.count() == 8
    assert lines.filter(F.col("customer_id").isNull()).count() == 0


def test_hotel_report_equals_the_analyses_run_alone(spark, odd, scratch_dir):
    reports = hotel.report(spark, odd, out=f"{scratch_dir}/report")
    assert set(reports) == set(hotel.CLEANED_ANALYSES)

    def rows(df):
        # Sums of doubles may differ in the last digits with the order of addition.
        return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect())

    for name in ("cancellation_rates", "describe", "room_long", "top_agents"):
        alone = hotel.CLEANED_ANALYSES[name](spark, odd)
        assert rows(reports[name]) == rows(alone), name


def _write_tables(spark, root: str, tables: dict) -> None:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_growth_edges_span_zero_non_positive_first_and_undated(spark, scratch_dir):
    # Made-up filings for the test. Fiscal year F runs April of F-1 to March of F.
    import datetime as dt

    d = dt.date
    calendar = [(d(2021, 4, 1), 2022, "Q1"), (d(2022, 4, 1), 2023, "Q1"), (d(2023, 4, 1), 2024, "Q1")]
    makers = [
        (d(2021, 4, 1), "4-Wheelers", "A", 100),
        (d(2023, 4, 1), "4-Wheelers", "A", 400),  # two years later: (400/100)^(1/2) - 1 = 1.0
        (d(2023, 4, 15), "4-Wheelers", "A", 999_999),  # mid-month: no calendar row, dropped
        (d(2022, 4, 1), "4-Wheelers", "B", 50),  # one fiscal year only: span 0
        (d(2021, 4, 1), "4-Wheelers", "C", 0),
        (d(2023, 4, 1), "4-Wheelers", "C", 10),  # first total 0: not positive
        (d(2021, 4, 1), "4-Wheelers", "D", None),
        (d(2022, 4, 1), "2-Wheelers", "E", 5),
    ]
    _write_tables(
        spark,
        scratch_dir,
        {
            "dim_date": (calendar, "date date, fiscal_year int, quarter string"),
            "sales_by_makers": (makers, "date date, vehicle_category string, maker_name string, sales_count int"),
        },
    )
    corrected = {r["maker_name"]: r["cagr"] for r in ev.maker_cagr(spark, scratch_dir).collect()}
    assert corrected == {"A": 1.0, "B": None, "C": None, "D": None}
    reported = {r["maker_name"]: r["cagr"] for r in ev.maker_cagr_as_reported(spark, scratch_dir).collect()}
    # Zero and null filings are left out; single filings give the max/min ratio over the span.
    assert reported == {"A": 1.0, "B": None, "C": None}


def test_penetration_decline_and_peak_low_months_on_edge_filings(spark, scratch_dir):
    # Made-up state filings for the test.
    import datetime as dt

    d = dt.date
    calendar = [(d(2021, 4, 1), 2022, "Q1"), (d(2021, 5, 1), 2022, "Q1"), (d(2023, 4, 1), 2024, "Q1")]
    states = [
        (d(2021, 4, 1), "Fell", "2-Wheelers", 1, 3),  # 2022: 1/3
        (d(2023, 4, 1), "Fell", "2-Wheelers", 333, 1000),  # 2024: 0.333 < 1/3, shown truncated
        (d(2021, 4, 1), "Flat", "2-Wheelers", 1, 4),
        (d(2023, 4, 1), "Flat", "4-Wheelers", 2, 8),  # equal rate: not a fall
        (d(2021, 4, 1), "NoTotal", "2-Wheelers", 5, 0),  # zero denominator: no 2022 rate
        (d(2023, 4, 1), "NoTotal", "2-Wheelers", 1, 10),
        (d(2021, 4, 1), "Only2022", "2-Wheelers", 9, 10),
        (d(2021, 5, 1), "Fell", "2-Wheelers", None, None),  # May 2021 holds only null counts
    ]
    _write_tables(
        spark,
        scratch_dir,
        {
            "dim_date": (calendar, "date date, fiscal_year int, quarter string"),
            "sales_by_state": (
                states,
                "date date, state string, vehicle_category string, electric_vehicles_sold int, total_vehicles_sold int",
            ),
        },
    )
    fell = [tuple(r) for r in ev.penetration_decline(spark, scratch_dir).collect()]
    assert fell == [("Fell", 33.33, 33.3)]
    months = {(r["fiscal_year"], r["season"]): (r["month"], r["ev_sold"]) for r in ev.peak_low_months(spark, scratch_dir).collect()}
    # May 2021's sum is null and is ignored; April holds 1 + 1 + 5 + 9.
    assert months == {(2022, "peak"): (4, 16), (2022, "low"): (4, 16), (2024, "peak"): (4, 336), (2024, "low"): (4, 336)}
    peaks = {r["fiscal_year"]: (r["month"], r["ev_sold"]) for r in ev.peak_month(spark, scratch_dir).collect()}
    # Taken as reported, a null monthly sum counts as the largest.
    assert peaks == {2022: (5, None), 2024: (4, 336)}


def test_card_report_equals_the_analyses_run_alone(spark, odd, scratch_dir):
    reports = card.report(spark, odd, out=f"{scratch_dir}/card-report")
    assert set(reports) == set(card.UTILIZATION_ANALYSES)
    for name, fn in card.UTILIZATION_ANALYSES.items():
        alone = fn(spark, odd)
        assert reports[name].columns == alone.columns, name
        assert Counter(map(tuple, reports[name].collect())) == Counter(map(tuple, alone.collect())), name
