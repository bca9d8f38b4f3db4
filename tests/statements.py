"""Expected-result SQL (DuckDB dialect) that states what a query returns, used to test the Spark jobs.

Each statement sits in a ``.sql`` file named after its query, in the library, beside
the module that computes it. The statements read the stored tables registered
as views under their own names, with the default parameters
(``as_of = 2027-01-01 00:00:00``).
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent / "shelfscope"

# Query name -> folder (inside the package) holding its statement.
LOCATIONS = {
    "scan_products": "sources",
    "stream_alerts": "streaming",
    "stream_ingest": "streaming",
    "stream_market_totals": "streaming",
    "stream_tier_changes": "streaming",
}


def sql(name: str) -> str:
    """The expected-result statement for query ``name``."""
    folder = LOCATIONS.get(name, "operators")
    return (ROOT / folder / f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query with an expected-result statement."""
    found = {p.stem for p in (ROOT / "operators").glob("*.sql")}
    found.update(LOCATIONS)
    return sorted(found)
