"""The retailer's business rules, used as default job parameters."""

from datetime import date

# Order statuses: those that count as a sale, and all that the source system may send.
VALID_STATUSES = ("paid", "confirmed")
KNOWN_STATUSES = ("paid", "confirmed", "cancelled", "draft")

# Status of an order or payment once the funds have been received.
PAID = "paid"

# Sales channel for in-store (point-of-sale) orders.
STORE_CHANNEL = "pos"

# Weekday labels on reports, Monday first.
WEEKDAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)

# Size of the customer ranking, and the minimum number of categories a customer needs to qualify.
TOP_CUSTOMERS = 10
MIN_CATEGORIES = 13

# Forecasts and recommenders are trained on the months before TEST_START and evaluated up to TEST_END's month.
TEST_START = date(2026, 1, 1)
TEST_END = date(2026, 3, 1)
FORECAST_WINDOW = 3

# Number of recommendations per list.
DEFAULT_TOP_K = 5

# Products featured on the dashboard.
FORECAST_PRODUCT = "Lampião de Proa 318"
RECOMMENDATION_PRODUCT = "Guincho Elétrico 2604"
