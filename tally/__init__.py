"""tally: business reporting and exploratory analysis on Spark DataFrames.

The package has two layers. ``tally.operators`` and ``tally.functions`` hold
reusable DataFrame operators (shares, rates, ranking, Pareto cuts, exact
quantiles, correlation, data-quality audits). ``tally.plans`` composes them
into ready-made analyses of card spending, Games medals, electric-vehicle
sales, hotel bookings and retail returns. ``tally.sources`` reads and writes
the tables those analyses use.
"""

__all__ = ["functions", "operators", "plans", "sources"]
