"""The retail data model: contracts, cleaning rules and quality checks for the three datasets."""

from __future__ import annotations

from tillhouse.contracts import Contract
from tillhouse.functions.parsing import as_date, as_number, as_text
from tillhouse.operators.checks import (
    NotNullCheck,
    ParentCheck,
    PositiveCheck,
    UniqueCheck,
)
from tillhouse.operators.cleaning import DatasetCleaner
from tillhouse.operators.dedup import Keep
from tillhouse.operators.validation import InParent, Positive, Required

CUSTOMERS = Contract(
    dataset="customers",
    keys=("customer_id",),
    readers={
        "customer_id": as_text,
        "customer_name": as_text,
        "email": as_text,
        "state": as_text,
        "signup_date": as_date,
    },
)
PRODUCTS = Contract(
    dataset="products",
    keys=("product_id",),
    readers={
        "product_id": as_text,
        "product_name": as_text,
        "category": as_text,
        "unit_price": as_number,
    },
)
SALES = Contract(
    dataset="sales",
    keys=("order_id",),
    readers={
        "order_id": as_text,
        "order_date": as_date,
        "customer_id": as_text,
        "product_id": as_text,
        "quantity": as_number,
        "unit_price": as_number,
    },
)

# In load order: parent datasets come before the dataset that references them.
CONTRACTS = {contract.dataset: contract for contract in (CUSTOMERS, PRODUCTS, SALES)}

# A change in any of these columns creates a new SCD Type 2 version in the dimension.
TRACKED_CUSTOMER_COLUMNS = ("customer_name", "email", "state")
TRACKED_PRODUCT_COLUMNS = ("category", "unit_price")

# Default quality gate thresholds, as a percentage of a dataset's rows.
MAX_INVALID_PCT = 10
MAX_NULL_PCT = 5

CleaningProfile = dict[str, DatasetCleaner]

STRICT: CleaningProfile = {
    "customers": DatasetCleaner(
        CUSTOMERS,
        Keep.FIRST,
        (Required("customer_id"), Required("email"), Required("signup_date")),
    ),
    "products": DatasetCleaner(
        PRODUCTS, Keep.FIRST, (Required("product_id"), Positive("unit_price"))
    ),
    "sales": DatasetCleaner(
        SALES,
        Keep.FIRST,
        (
            Required("order_id"),
            Required("order_date"),
            InParent("customer_id", "customers"),
            InParent("product_id", "products"),
            Positive("quantity"),
            Positive("unit_price"),
        ),
    ),
}


def basic_profile(allow_negative_quantity: bool = False) -> CleaningProfile:
    """Build the lenient cleaning profile, which keeps the last record for each key.

    ``allow_negative_quantity`` accepts negative quantities (returns) as well as zero quantities.
    """
    quantity_rule = (
        Required("quantity") if allow_negative_quantity else Positive("quantity")
    )
    return {
        "customers": DatasetCleaner(
            CUSTOMERS,
            Keep.LAST,
            (Required("customer_id"), Required("customer_name"), Required("email")),
        ),
        "products": DatasetCleaner(
            PRODUCTS,
            Keep.LAST,
            (Required("product_id"), Required("product_name"), Required("unit_price")),
        ),
        "sales": DatasetCleaner(
            SALES,
            Keep.LAST,
            (
                InParent("customer_id", "customers"),
                InParent("product_id", "products"),
                quantity_rule,
                Required("unit_price"),
            ),
        ),
    }


BASIC = basic_profile()

QUALITY_CHECKS = {
    "customers": (
        NotNullCheck(("customer_id", "customer_name", "email")),
        UniqueCheck(("customer_id",)),
    ),
    "products": (
        NotNullCheck(("product_id", "product_name", "unit_price")),
        UniqueCheck(("product_id",)),
    ),
    "sales": (
        NotNullCheck(("order_id", "customer_id", "product_id", "quantity")),
        UniqueCheck(("order_id",)),
        PositiveCheck("quantity"),
        ParentCheck("customer_id", "customers", "customer_id"),
        ParentCheck("product_id", "products", "product_id"),
    ),
}
