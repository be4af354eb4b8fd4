"""Results follow the tables as they are: appended rows, other calendars, repeated loads and odd files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tally.operators.statistics import describe
from tally.plans import card, ev, hotel
from tally.sources.sinks import latest_run

EVENT = (
    "id long, name string, sex string, age string, height string, weight string, team string, noc string, "
    "games string, year int, season string, city string, sport string, event string, medal string"
)


def _write(spark, root, name, rows, schema, mode="errorifexists"):
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(f"{root}/{name}.parquet")


def test_fiscal_years_follow_the_calendar_table(spark, scratch_dir):
    # Made-up filings, one a month, under a fiscal year from January to December.
    months = [dt.date(2023, m, 1) for m in range(1, 13)]
    _write(spark, scratch_dir, "dim_date", [(d, 2023, f"Q{(d.month + 2) // 3}") for d in months], "date date, fiscal_year int, quarter string")
    rows = [(d, ev.TWO_WHEELERS, "Maker", 1) for d in months]
    _write(spark, scratch_dir, "sales_by_makers", rows, "date date, vehicle_category string, maker_name string, sales_count int")
    found = ev.top_bottom_makers_fy2023(spark, scratch_dir).collect()
    assert {row["maker_name"] for row in found} == {"Maker"}
    assert all(12 in tuple(row) for row in found)


def test_table_function_sees_appended_spends_and_joins_like_a_table(spark, scratch_dir):
    # Made-up card holders.
    holders = [(c, "21-24", "Pune", "IT", "F", "Single", 100) for c in ("CX1", "CX2")]
    _write(
        spark, scratch_dir, "card_customers", holders,
        "customer_id string, age_group string, city string, occupation string, gender string, marital_status string, avg_income int",
    )
    spends = "customer_id string, month string, category string, payment_type string, spend int"
    _write(spark, scratch_dir, "card_spends", [("CX1", "May", "Food", "UPI", 50)], spends)
    assert card.income_utilization_function(spark, scratch_dir).count() == 1
    _write(spark, scratch_dir, "card_spends", [("CX2", "May", "Food", "UPI", 25)], spends, "append")
    call = f"SELECT out_customer_id, out_avg_income_utilization FROM {card.UTILIZATION_FUNCTION}()"
    assert {tuple(row) for row in spark.sql(call).collect()} == {("CX1", 50.0), ("CX2", 25.0)}
    again = card.income_utilization_function(spark, scratch_dir)
    direct = card.income_utilization(spark, scratch_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, direct.collect()))
    customers = spark.read.parquet(f"{scratch_dir}/card_customers.parquet")
    assert again.join(customers, F.col("out_customer_id") == F.col("customer_id")).count() == 2


def test_a_second_load_keeps_the_first_and_returns_the_current_rows(spark, odd, scratch_dir):
    first = card.load_spends(spark, odd, out=scratch_dir)
    second = card.load_spends(spark, odd, out=scratch_dir)
    assert first.count() == second.count() == latest_run(spark, f"{scratch_dir}/spends").count()
    assert spark.read.parquet(f"{scratch_dir}/spends").count() == 2 * second.count()
    orphans = {(r["customer_id"], r["n"]) for r in latest_run(spark, f"{scratch_dir}/spends_orphans").collect()}
    assert orphans == {(r["customer_id"], r["n"]) for r in card.orphan_spends(spark, odd).collect()}


def test_describe_keeps_a_column_of_nulls(spark):
    rows = describe(spark.createDataFrame([(1, None), (3, None)], "a int, b int"), ["b", "a"]).collect()
    assert [(r["column_name"], r["n"], r["mean"], r["p50"]) for r in rows] == [("b", 0, None, None), ("a", 2, 2.0, 2.0)]


def test_hotels_of_the_year_matrix_come_from_the_data(spark):
    rows = spark.createDataFrame([(2016, "A"), (2016, "B"), (2017, "C")], "arrival_date_year int, hotel string")
    found = hotel.year_matrix(spark, "", bookings=rows)
    assert found.columns == ["arrival_date_year", "A", "B", "C"]
    assert [tuple(r) for r in found.collect()] == [(2016, 1, 1, None), (2017, None, None, 1)]
