"""Business constants of the retail pricing model.

These values are part of the data contract: category names, store formats,
the open-interval sentinel, the default reporting horizon and the demand
model's default parameters.
"""

from __future__ import annotations

import datetime as dt

# Open-ended validity intervals end on this date.
OPEN_END = dt.date(9999, 12, 31)

# Default reporting horizon, both ends included (730 days).
HORIZON_START = dt.date(2024, 7, 1)
HORIZON_END = dt.date(2026, 6, 30)

# Accepted category names, in the order the product master uses them.
CATEGORIES = ["Bier", "Wasser", "Softdrinks", "Saft", "Wein", "Spirituosen"]

# Accepted store regions and formats.
REGIONS = ["Berlin", "Brandenburg"]
STORE_FORMATS = ["Kompakt", "Standard", "XL"]

# Accepted promotion discounts, in percent.
DISCOUNTS = [10, 15, 20, 25]

# Demand model per category: base units per store-day, price elasticity,
# summer amplitude and winter amplitude.
CATEGORY_PARAMS = {
    "Bier": {"base_demand": 6.0, "elasticity": -1.3, "summer_amp": 0.45, "winter_amp": 0.0},
    "Wasser": {"base_demand": 8.0, "elasticity": -0.6, "summer_amp": 0.55, "winter_amp": 0.0},
    "Softdrinks": {"base_demand": 5.0, "elasticity": -1.0, "summer_amp": 0.35, "winter_amp": 0.0},
    "Saft": {"base_demand": 3.0, "elasticity": -0.9, "summer_amp": 0.10, "winter_amp": 0.05},
    "Wein": {"base_demand": 2.0, "elasticity": -0.8, "summer_amp": 0.0, "winter_amp": 0.30},
    "Spirituosen": {"base_demand": 1.2, "elasticity": -0.7, "summer_amp": 0.0, "winter_amp": 0.50},
}

# Demand factor by weekday, Monday to Sunday; stores are closed on Sunday.
WEEKDAY_FACTORS = [0.85, 0.85, 0.9, 1.0, 1.35, 1.45, 0.0]

# Seasonal bumps: summer peak day of year and width, winter width.
SUMMER_PEAK_DOY = 200
SUMMER_WIDTH = 45.0
WINTER_WIDTH = 25.0

# Store size factor by store format.
SIZE_FACTORS = {"Kompakt": 0.6, "Standard": 1.0, "XL": 1.7}

# Display boost on promotion and the lowest shelf price used in the response.
PROMO_BOOST = 1.25
MIN_RESPONSE_PRICE = 0.01

# Competitors and their price level against own list prices.
COMPETITOR_BIAS = {"Trinkfix Discount": 0.97, "Kistenkönig": 1.02}
COMPETITOR_PRICE_FLOOR = 0.29

# Lowest list price reachable by compounding price changes.
PRICE_FLOOR = 0.39

# Business-key patterns, matched against the whole value.
KEY_PATTERNS = {"product_id": "P[0-9]+", "store_id": "S[0-9]+", "promo_id": "PR[0-9]+"}
