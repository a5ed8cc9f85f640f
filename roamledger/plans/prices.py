"""The vendor price job, which builds two price tables and a comparison from five price sheets."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from roamledger.models.similarity import Scorer, subsequence_ratio
from roamledger.operators import prices
from roamledger.sources.catalog import Target, overwrite_warehouse_table
from roamledger.sources.scratch import materialize
from roamledger.sources.tables import SourceTables

THREE_VENDOR_TABLE = "three_vendor_prices"
FOUR_VENDOR_TABLE = "four_vendor_prices"
COMPARISON_TABLE = "vendor_price_comparison"


@dataclass(frozen=True)
class MatchSettings:
    """Fuzzy matching settings for carrier names: the scorer and the minimum scores for sheets c and d."""

    named_cutoff: float = 50
    band_cutoff: float = 60
    scorer: Scorer = subsequence_ratio


DEFAULT_MATCHING = MatchSettings()


def build_coded_prices(tables: SourceTables) -> DataFrame:
    """Merge the prices of the two vendors that provide network codes along with country and carrier."""
    return prices.merge_coded_prices(
        tables["price_sheets"], tables["country_spellings"]
    )


def match_named_offers(
    tables: SourceTables,
    coded_prices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCHING,
) -> DataFrame:
    """Fuzzy-match each offer in sheet c to the closest carrier from `build_coded_prices`."""
    offers = prices.named_offers(tables["price_sheets"], tables["network_countries"])
    return prices.match_carriers(
        prices.with_clean_name(offers, prices.NAMED_STOPWORDS),
        prices.with_clean_name(coded_prices, prices.CODED_STOPWORDS),
        settings.named_cutoff,
        settings.scorer,
    )


def match_band_offers(
    tables: SourceTables,
    three_vendor_prices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCHING,
) -> DataFrame:
    """Fuzzy-match each offer in sheet d to the closest carrier in the three-vendor price table."""
    offers = prices.band_offers(tables["price_sheets"], tables["network_countries"])
    return prices.match_carriers(
        prices.with_clean_name(offers),
        prices.with_clean_name(three_vendor_prices),
        settings.band_cutoff,
        settings.scorer,
    )


@dataclass(frozen=True)
class PriceTables:
    """The output tables of one run, written to `warehouse` (a directory or a catalog namespace).

    Each table is overwritten on first use and then read back, by name if it is in the catalog. No output
    from earlier runs is reused, so an interrupted run is safe to retry.
    """

    tables: SourceTables
    warehouse: Target
    settings: MatchSettings = DEFAULT_MATCHING

    @cached_property
    def coded(self) -> DataFrame:
        return materialize(build_coded_prices(self.tables), "coded_prices")

    @cached_property
    def three_vendors(self) -> DataFrame:
        """Prices from sheets a to c, with the original spellings and match scores for sheet c."""
        matched = match_named_offers(self.tables, self.coded, self.settings)
        return overwrite_warehouse_table(
            self.warehouse,
            THREE_VENDOR_TABLE,
            prices.add_named_prices(self.coded, matched),
        )

    @cached_property
    def four_vendors(self) -> DataFrame:
        """Prices from sheets a to d, with the original spellings and match scores for sheets c and d."""
        matched = match_band_offers(self.tables, self.three_vendors, self.settings)
        return overwrite_warehouse_table(
            self.warehouse,
            FOUR_VENDOR_TABLE,
            prices.add_band_prices(self.three_vendors, matched),
        )

    @property
    def summary(self) -> DataFrame:
        return self.four_vendors.select(*prices.SUMMARY_COLUMNS)

    @cached_property
    def comparison(self) -> DataFrame:
        """The price comparison across all five vendors, including any extra columns from sheet e."""
        sheets = self.tables.with_further_columns("price_sheets")
        comparison_df = prices.build_price_comparison(
            self.summary, prices.list_offers(sheets)
        )
        return overwrite_warehouse_table(
            self.warehouse,
            COMPARISON_TABLE,
            prices.with_extra_list_columns(comparison_df, sheets),
        )


def compare_vendor_prices(
    tables: SourceTables, warehouse: Target, settings: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Rebuild both price tables and compare sheet e with the summary, without writing the comparison."""
    summary = PriceTables(tables, warehouse, settings).summary
    return prices.build_price_comparison(
        summary, prices.list_offers(tables["price_sheets"])
    )


def list_omissions(price_tables: PriceTables) -> DataFrame:
    """Write the comparison table and return the other vendors' prices that it omits."""
    return prices.find_omitted_prices(
        price_tables.summary,
        price_tables.comparison,
        price_tables.tables["price_sheets"],
    )


def review_matches(price_tables: PriceTables) -> DataFrame:
    """Write both price tables and return each inexact name match with both spellings and its runner-up."""
    settings = price_tables.settings
    named_matches = prices.with_runner_up(
        prices.with_clean_name(
            prices.inexact_matches(price_tables.three_vendors, "c"),
            prices.NAMED_STOPWORDS,
        ),
        prices.with_clean_name(price_tables.coded, prices.CODED_STOPWORDS),
        settings.named_cutoff,
        settings.scorer,
    )
    band_matches = prices.with_runner_up(
        prices.with_clean_name(prices.inexact_matches(price_tables.four_vendors, "d")),
        prices.with_clean_name(price_tables.three_vendors),
        settings.band_cutoff,
        settings.scorer,
    )
    return named_matches.union(band_matches).select(
        "sheet", *prices.MATCH_COLUMNS, "next_carrier", "next_score", "outscored"
    )
