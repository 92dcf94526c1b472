"""Business codes, labels and thresholds. Every published metric depends on these values."""

from typing import NamedTuple

BUSINESS_TIMEZONE = "Asia/Jerusalem"
BASELINE_DAYS = 7

# Values of txn_type that are payment attempts.
TXN_TYPE_RECEIPT = 0
TXN_TYPE_AUTH = 7

# An unlabelled TRY receipt below this dollar amount is classified as the shipping charge.
SHIPPING_LIMIT = 10

# A PayPal receipt more than this many whole minutes after the order's first purchase is an add-on.
POST_PURCHASE_MINUTES = 20

SUBSCRIPTION_SITE_PARTS = (10, 12)

# The only two string values recognised as a gateway outcome.
GATEWAY_APPROVED = "True"
GATEWAY_DECLINED = "False"

# Order stages, matching the gateway's labels.
AUTH_ORIGINAL = "AUTH_ORIGINAL"
AUTH_MODIFIED = "AUTH_MODIFIED"
CAPTURE_SHIPPING = "CAPTURE_SHIPPING"
CAPTURE_FOLLOW_UP = "CAPTURE_FOLLOW_UP"
FORCE_CAPTURE = "FORCE_CAPTURE"
CAPTURE_FULL = "CAPTURE_FULL"
CAPTURE_POST_PURCHASE = "CAPTURE_POST_PURCHASE"
STAGES = (
    AUTH_ORIGINAL,
    AUTH_MODIFIED,
    CAPTURE_SHIPPING,
    CAPTURE_FOLLOW_UP,
    FORCE_CAPTURE,
    CAPTURE_FULL,
    CAPTURE_POST_PURCHASE,
)

# Purchase order types.
BUY = "BUY"
SUB = "SUB"

# Payment methods and their report metric codes.
CREDIT_CARD = "Credit Card"
APPLE_PAY = "Apple Pay"
PAYPAL = "PayPal"
METHOD_BY_METRIC = {"CC": CREDIT_CARD, "AP": APPLE_PAY, "PP": PAYPAL}
METHODS = tuple(METHOD_BY_METRIC.values())
OVERALL = "Overall"
METRICS = (OVERALL, *METHOD_BY_METRIC)

# The provider for all non-PayPal methods, and its label for Apple Pay.
GATEWAY = "Gateway"
GATEWAY_APPLE_PAY = "ApplePay"

# Grading thresholds for the delta from the baseline, in percentage points.
RED_THRESHOLD_PP = -3.0
YELLOW_THRESHOLD_PP = -1.0
FALLING_THRESHOLD_PP = -0.5


class Funnel(NamedTuple):
    """``code`` prefixes report columns; ``title`` and ``note`` appear on the scorecard."""

    code: str
    title: str
    note: str | None = None


TRY_AUTH_FUNNEL = Funnel("TryAuth", "TRY Auth")
TRY_SHIP_FUNNEL = Funnel("TryShip", "TRY Shipping")
BUY_FUNNEL = Funnel("Buy", "BUY")
SUB_FUNNEL = Funnel("Sub", "SUB", "first attempt only")
FUNNELS = (TRY_AUTH_FUNNEL, TRY_SHIP_FUNNEL, BUY_FUNNEL, SUB_FUNNEL)


class Period(NamedTuple):
    """A comparison period, displayed as ``label`` in reports and ``name`` on the scorecard."""

    sort_order: int
    label: str
    name: str


PREVIOUS_MONTH = Period(1, "P1. Previous month", "Prev month")
MONTH_TO_DATE = Period(2, "P2. MTD (excl yesterday)", "MTD")
LAST_WEEK = Period(3, "P3. Last 7d", "Last 7d")
YESTERDAY = Period(4, "P4. Yesterday", "Yesterday")
PERIODS = (PREVIOUS_MONTH, MONTH_TO_DATE, LAST_WEEK, YESTERDAY)
DEEP_DIVE_WEEK_LABEL = "P3. 7d ended before yesterday"
