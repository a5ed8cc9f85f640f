"""Business rules for the usage and cost jobs."""

from dataclasses import dataclass
from typing import NamedTuple

# Fair-use limit per card and cycle. Larger and "unlimited" packages are capped at this size for planning.
FAIR_USE_GB = 60.0

# Products used for test cards, and suppliers that don't issue invoices.
TEST_PRODUCTS = (
    "60011626",
    "60011749",
    "60011845",
    "60011982",
    "60011984",
    "60012166",
    "60012168",
)
UNBILLED_SUPPLIERS = (2275, 2365, 2434, 2435)


class CountryOverride(NamedTuple):
    """A fixed reporting country for a set of products, regardless of which networks carried their traffic."""

    products: tuple[str, ...]
    country_code: str
    description: str
    country_name: str


COUNTRY_OVERRIDES = (
    CountryOverride(("60011417", "60011613"), "GU", "Guam & Saipan", "关岛塞班"),
)


@dataclass(frozen=True)
class BillingRules:
    """Settings that control which products are billed, where they are reported and how they are charged.

    With `merge_equal_batches`, two cycles of a product with the same card count are treated as one
    renewed batch and charged once. With `compare_fees_as_entered`, conflicting fees resolve to the
    highest raw value regardless of unit; otherwise they resolve to the highest fee per GB.
    """

    excluded_products: tuple[str, ...] = TEST_PRODUCTS
    excluded_suppliers: tuple[int, ...] = UNBILLED_SUPPLIERS
    fixed_countries: tuple[CountryOverride, ...] = COUNTRY_OVERRIDES
    cap_gb: float = FAIR_USE_GB
    merge_equal_batches: bool = True
    compare_fees_as_entered: bool = True


DEFAULT_RULES = BillingRules()
