"""Queries on vendor price sheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roamledger.functions.dates import Month
from roamledger.operators import prices, vendors
from roamledger.plans import prices as price_jobs
from roamledger.plans.prices import DEFAULT_MATCHING, MatchSettings, PriceTables
from roamledger.queries import RUN_DATE
from roamledger.sources.scratch import scratch_namespace, scratch_path
from roamledger.sources.tables import ParquetTables, SourceTables


def network_price_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Join sheets a and b on network code, keeping codes that appear in only one sheet."""
    return price_jobs.build_coded_prices(ParquetTables(spark, folder))


def sheet_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers in sheet c with canonical country names and codes."""
    tables = ParquetTables(spark, folder)
    return prices.named_offers(tables["price_sheets"], tables["network_countries"])


def carrier_name_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and normalized carrier names on both sides of the fuzzy match for sheet c."""
    tables = ParquetTables(spark, folder)

    def normalize_names(
        df: DataFrame, side: str, stopwords: tuple[str, ...]
    ) -> DataFrame:
        names = df.select(lit(side).alias("side"), "country", "country_code", "carrier")
        return prices.with_clean_name(names.distinct(), stopwords)

    coded_names = normalize_names(
        price_jobs.build_coded_prices(tables), "ab", prices.CODED_STOPWORDS
    )
    offers = prices.named_offers(tables["price_sheets"], tables["network_countries"])
    return coded_names.union(normalize_names(offers, "c", prices.NAMED_STOPWORDS))


def carrier_best_match(
    spark: SparkSession, folder: str, settings: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Fuzzy-match each offer in sheet c to the closest carrier name in sheets a and b for the same country."""
    tables = ParquetTables(spark, folder)
    return price_jobs.match_named_offers(
        tables, price_jobs.build_coded_prices(tables), settings
    )


def three_vendor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged prices of sheets a to c and return the stored rows."""
    price_tables = PriceTables(
        ParquetTables(spark, folder), scratch_path(spark, "prices")
    )
    return price_tables.three_vendors.select(*prices.THREE_VENDOR_COLUMNS)


def band_sheet_best_match(
    spark: SparkSession, folder: str, settings: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Fuzzy-match each offer in sheet d to the closest carrier name in sheets a to c for the same country."""
    tables = ParquetTables(spark, folder)
    merged_prices = PriceTables(
        tables, scratch_path(spark, "prices"), settings
    ).three_vendors
    return price_jobs.match_band_offers(tables, merged_prices, settings)


def four_vendor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price summary of sheets a to d and return the stored rows sorted by country."""
    return _summary(ParquetTables(spark, folder)).orderBy("country")


def network_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the price summary to a lookup table with one row per network code."""
    return prices.build_price_lookup(_summary(ParquetTables(spark, folder)))


def code_list_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each offer in sheet e to the other vendors' prices on its first matching network code."""
    tables = ParquetTables(spark, folder)
    return prices.match_first_known_code(
        _list_offers(tables), prices.build_price_lookup(_summary(tables))
    )


def unlisted_network_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price summary rows for networks missing from sheet e."""
    tables = ParquetTables(spark, folder)
    return prices.unlisted_prices(_summary(tables), _list_offers(tables))


def vendor_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Run the vendor price job and return all five vendors' prices side by side."""
    return price_jobs.compare_vendor_prices(
        ParquetTables(spark, folder), scratch_path(spark, "prices")
    )


def price_comparison_omissions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comparison with all of sheet e's columns and list the other vendors' prices that it omits."""
    return price_jobs.list_omissions(
        PriceTables(ParquetTables(spark, folder), scratch_path(spark, "prices"))
    )


def carrier_match_review(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price tables to the catalog and list each inexact name match with its second-best candidate."""
    return price_jobs.review_matches(
        PriceTables(ParquetTables(spark, folder), scratch_namespace(spark))
    )


def cheapest_vendor_per_network(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cheapest and second-cheapest vendor for each network."""
    return vendors.cheapest_vendors(_network_prices(ParquetTables(spark, folder)))


def usage_repriced_by_vendor(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reprice the month's roaming usage at each vendor's rates and report how much of it each vendor covers."""
    tables = ParquetTables(spark, folder)
    return vendors.reprice_roaming(
        tables["usage_records"], _network_prices(tables), Month.of(run_date)
    )


def vendor_country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the coverage and price level of vendors a to d in each country."""
    return vendors.summarize_country_coverage(_summary(ParquetTables(spark, folder)))


def carrier_code_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group network codes into connected components, linking codes that a vendor lists together."""
    return vendors.find_connected_codes(ParquetTables(spark, folder)["price_sheets"])


def _summary(tables: SourceTables) -> DataFrame:
    return PriceTables(tables, scratch_path(tables.spark, "prices")).summary


def _list_offers(tables: SourceTables) -> DataFrame:
    return prices.list_offers(tables["price_sheets"])


def _network_prices(tables: SourceTables) -> DataFrame:
    return vendors.network_prices(_summary(tables), _list_offers(tables))
