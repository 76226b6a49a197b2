"""shelfwise: retail pricing data on Spark.

Raw feeds (product, store, price and promotion masters, daily point-of-sale
totals, competitor quote documents and weather documents) arrive as text.
The package types them into staging relations, checks them with declarative
column rules, reconciles loads, and computes point-in-time prices,
promotion calendars, competitor comparisons and demand baselines, all as
DataFrame transformations that Spark plans and distributes.
"""

__version__ = "0.1.0"
