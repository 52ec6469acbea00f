"""Sample landing files for a small shop. All customer names and addresses are fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

from tillhouse.plans.folders import StoragePaths

CUSTOMERS_CSV = """\
customer_id,customer_name,email,state,signup_date
C001,"Quill, Ada",ada@shop.example,TX,2025-01-10
C002,Ben Fern,ben@shop.example,CA,2025-02-14
C003,Cy Moor,cy@shop.example,AZ,2025-03-20
C003,Cy Moor,cy@shop.example,AZ,2025-03-20
C004,Di Vale,,WA,2025-04-01
"""
PRODUCTS_CSV = """\
product_id,product_name,category,unit_price
P100,Desk Tray,Office,49.99
P101,Speaker,Electronics,89.50
P102,Charger,Electronics,39.00
P103,Stapler,Office,25.75
"""
SALES_CSV = """\
order_id,order_date,customer_id,product_id,quantity,unit_price
O1001,2026-07-25,C001,P100,2,49.99
O1002,2026-07-25,C002,P101,1,89.50
O1003,2026-07-26,C003,P102,3,39.00
O1004,2026-07-27,C001,P103,2,25.75
O1004,2026-07-27,C001,P103,2,25.75
O1005,2026-07-28,C999,P100,1,49.99
O1006,2026-07-28,C002,P102,-1,39.00
"""

DAILY_REVENUE = [
    (date(2026, 7, 25), Decimal("189.48")),
    (date(2026, 7, 26), Decimal("117.00")),
    (date(2026, 7, 27), Decimal("51.50")),
]
REVENUE_BY_CATEGORY = [
    ("Electronics", Decimal("206.50")),
    ("Office", Decimal("151.48")),
]


def set_up_shop(root: Path) -> StoragePaths:
    """Write the three sample landing files under ``root`` and return the storage paths."""
    paths = StoragePaths.under(str(root))
    Path(paths.landing).mkdir(parents=True)
    write_deliveries(
        paths, customers=CUSTOMERS_CSV, products=PRODUCTS_CSV, sales=SALES_CSV
    )
    return paths


def write_deliveries(paths: StoragePaths, **csv_by_dataset: str) -> None:
    for dataset, text in csv_by_dataset.items():
        Path(paths.delivery(dataset)).write_text(text, encoding="utf-8")


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
