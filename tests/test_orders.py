"""Items bought together: odd lines, repeated lines and invoices of many items."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tally.plans.orders import BASKET_PART, bought_together, pair_counts

LINE = (
    "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
    "price double, customer_id bigint, country string"
)


def test_pairs_of_large_and_odd_baskets(spark):
    items = [f"{i:04d}" for i in range(2 * BASKET_PART + 9)]
    baskets = {"large": items, "part": items[:BASKET_PART], "small": items[5:8], "single": items[:1]}
    rows = [(basket, item) for basket, held in baskets.items() for item in held]
    rows += [("small", items[5]), ("small", None), (None, items[0]), (None, items[1]), (None, None)]
    wanted = Counter(pair for held in baskets.values() for pair in combinations(held, 2))
    found = pair_counts(spark.createDataFrame(rows, "basket string, item string"), "basket", "item")
    assert found.columns == ["item", "partner", "n"]
    assert {(item, partner): n for item, partner, n in found.collect()} == wanted
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_share_counts_every_invoice_of_an_item(spark, scratch_dir):
    # Made-up lines: B is also on an invoice of its own, A on lines without an invoice, and a return counts for nothing.
    lines = [("1", "A", 1), ("1", "B", 1), ("1", "B", 2), ("2", "B", 1), (None, "A", 1), (None, "A", 3), ("3", "A", -1), ("3", "B", -1), ("1", None, 1)]
    rows = [(invoice, item, None, quantity, None, None, None, None) for invoice, item, quantity in lines]
    for sheet in ("retail_sheet_2009_2010", "retail_sheet_2010_2011"):
        spark.createDataFrame(rows, LINE).write.parquet(f"{scratch_dir}/{sheet}.parquet")
    found = sorted(map(tuple, bought_together(spark, scratch_dir).collect()))
    assert found == [("A", 1, "B", 1, 0.5), ("B", 1, "A", 1, 0.5)]
