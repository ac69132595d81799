"""Run parameters shared by the operators.

The values that must match the reporting scheme are stated here once:
the insurer scheme pattern, the opening-stock markers, the lot-date bounds
and the bill types of each export feed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# SQL LIKE pattern of the insurer scheme; '_' matches any one character.
DEFAULT_SCHEME = "YB_LYG_JG%"
# Scheme code written for stores enrolled by a ledger rebuild.
REBUILD_SCHEME_CODE = "YB_LYG_JG"
# Ledger source_entity that marks an opening-stock row.
OPENING_ENTITY = "InitStqtyLst"
# Stock-history memo that marks an opening balance ("opening stock").
OPENING_MEMO = "期初"
# Lot dates are kept when their year lies in this inclusive range.
LOT_YEAR_MIN = 1000
LOT_YEAR_MAX = 2099
# Expiry date written for a missing or absurd lot expiry date.
DEFAULT_EXPIRY = _dt.date(2099, 1, 1)
# Default run time of the job entry points (business dates end in 2024).
DEFAULT_RUN_TS = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Movement feeds in export order: (feed name, bill type).
MOVEMENT_FEEDS = (
    ("export_transfer_in", 3),
    ("export_transfer_back", 4),
    ("export_internal_purchase_return", 4),
    ("export_purchase_return", 10),
    ("export_sale_return", 2),
    ("export_sale", 1),
    ("export_internal_purchase", 3),
    ("export_purchase", 9),
    ("export_distribution_return", 4),
    ("export_stock_gain", 7),
    ("export_stock_loss", 8),
)
FEED_ORDER = {name: i for i, (name, _) in enumerate(MOVEMENT_FEEDS)}
OPENING_FEED = "export_opening_stock"
FEED_PREFIX = "export_"


def feed_name(name: str) -> str:
    """Full feed name ('sale' and 'export_sale' both give 'export_sale')."""
    return name if name.startswith(FEED_PREFIX) else FEED_PREFIX + name

# Ledger come_from written by a rebuild, per bill type.
REBUILD_COME_FROM = {
    0: "Stini",
    1: "ResaDoc",
    2: "ResaDoc",
    3: "StTransfer",
    4: "GpcsBack",
    7: "StOf",
    8: "StLs",
    9: "SuPur",
    10: "SuBack",
}


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one export or rebuild run."""

    run_ts: _dt.datetime = DEFAULT_RUN_TS
    scheme: str = DEFAULT_SCHEME
    default_vendor: str = ""
    run_id: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def run_date(self) -> _dt.date:
        return self.run_ts.date()
