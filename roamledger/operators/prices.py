"""Merge five vendors' price sheets into one comparison table.

The vendors identify a network in different ways:

    a   one network code (plmn) per offer
    b   a '/'-separated list of codes, with prices in another currency
    c   country and carrier name only
    d   country and carrier name only, with a price per annual revenue band
    e   a ','-separated list of codes
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    split,
    struct,
    try_element_at,
    when,
)

from roamledger.functions.text import named, split_codes, strip_tokens
from roamledger.models.similarity import Scorer
from roamledger.operators.combine import outer_merge, skew_join, union_by_name
from roamledger.operators.matching import best_matches
from roamledger.sources.csv_files import make_unique_column_names

# Delimiters for the sheets that list multiple network codes per offer.
CODE_SEPARATORS = {"b": "/", "e": ","}

# Exchange rate from sheet b's currency to USD, and the decimal places of a per-MB price.
SHEET_B_USD_RATE = 0.13
PRICE_DECIMALS = 5

# Sheet c country names missing from the network table, mapped to their canonical name and code.
COUNTRY_ALIASES = {
    "British Virgin Islands": ("Virgin Islands British", "VG"),
    "Hong Kong": ("CN HongKong", "HK"),
    "Saint Lucia": ("Saint Lucia", "LC"),
    "Taiwan": ("CN Taiwan", "TW"),
    "United States": ("America", "US"),
}

# Stopwords that don't help identify a carrier, in removal order.
CODED_STOPWORDS = ("Communications",)
NAMED_STOPWORDS = ("Communications Inc. ", "Reliance")

# Sheet e's placeholder for a carrier that the vendor couldn't identify.
UNKNOWN_CARRIER = "Not Found"

BANDS = ["band_low", "band_mid", "band_high"]
THREE_VENDOR_COLUMNS = [
    "country",
    "carrier",
    "country_code",
    "plmn",
    "price_a",
    "price_b",
    "price_c",
]
SUMMARY_COLUMNS = [*THREE_VENDOR_COLUMNS, *BANDS]
_SUMMARY_VALUES = [column for column in SUMMARY_COLUMNS if column != "plmn"]
_CARRIER_KEYS = ["country_code", "carrier"]

# Columns of a name-matched offer that are stored in the price tables, suffixed `_c` or `_d` by source sheet.
MATCH_COLUMNS = ["country", "country_code", "carrier", "matched_carrier", "score"]


def filter_sheet(sheets: DataFrame, vendor: str) -> DataFrame:
    return sheets.filter(col("sheet") == vendor)


def merge_coded_prices(sheets: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Outer join sheets a and b on network code, repeating each row per matching code in `country_lookup`."""
    offers_a = filter_sheet(sheets, "a").select(
        "country", "carrier", "plmn", col("price").alias("price_a")
    )
    offers_b = filter_sheet(sheets, "b").select(
        "country",
        "carrier",
        explode(split("plmn", CODE_SEPARATORS["b"])).alias("plmn"),
        F.round(col("price") * SHEET_B_USD_RATE, PRICE_DECIMALS).alias("price_b"),
        "network_types",
    )
    merged = outer_merge(
        offers_a.distinct(), offers_b, ["plmn"], ["plmn"], nulls_match=False
    )
    return skew_join(merged, country_lookup.distinct(), ["country"], "left").select(
        "country",
        "country_code",
        "plmn",
        "carrier",
        "price_a",
        "price_b",
        "network_types",
    )


def named_offers(sheets: DataFrame, networks: DataFrame) -> DataFrame:
    """Return deduplicated sheet c offers with canonical country names and codes."""
    aliases = map_from_arrays(
        lit(list(COUNTRY_ALIASES)),
        lit([list(canonical) for canonical in COUNTRY_ALIASES.values()]),
    )
    alias = try_element_at(aliases, "country")
    return (
        _with_country_code(filter_sheet(sheets, "c"), networks)
        .select(
            coalesce(alias[0], "country").alias("country"),
            coalesce(alias[1], "country_code").alias("country_code"),
            "carrier",
            col("price").alias("price_c"),
        )
        .distinct()
    )


def band_offers(sheets: DataFrame, networks: DataFrame) -> DataFrame:
    """Return sheet d offers, with one row per offer and matching country code."""
    offers = _with_country_code(filter_sheet(sheets, "d"), networks)
    return offers.select("row_id", "country_code", "country", "carrier", *BANDS)


def list_offers(sheets: DataFrame) -> DataFrame:
    """Return sheet e offers with an identified carrier, parsing each code list into a `codes` array."""
    return (
        filter_sheet(sheets, "e")
        .filter(col("carrier") != UNKNOWN_CARRIER)
        .select(
            col("row_id").alias("list_row_id"),
            col("carrier").alias("list_carrier"),
            "plmn",
            col("price").alias("price_e"),
            split_codes("plmn", CODE_SEPARATORS["e"]).alias("codes"),
        )
    )


def with_clean_name(df: DataFrame, stopwords: Sequence[str] = ()) -> DataFrame:
    """Add `clean_name` by stripping the row's country, country code and `stopwords` from the carrier name."""
    tokens = [col("country"), col("country_code"), *map(lit, stopwords)]
    return df.withColumn("clean_name", strip_tokens("carrier", tokens))


def match_carriers(
    offers: DataFrame, candidates: DataFrame, cutoff: float, scorer: Scorer
) -> DataFrame:
    """Replace each offer's `clean_name` with the `matched_carrier` and `score` of its best fuzzy match."""
    matched = best_matches(
        offers,
        candidates,
        block="country_code",
        name="clean_name",
        label="carrier",
        cutoff=cutoff,
        scorer=scorer,
    )
    return matched.drop("clean_name")


def add_named_prices(coded_prices: DataFrame, matched: DataFrame) -> DataFrame:
    """Outer join `merge_coded_prices` output with matched sheet c offers. Unmatched offers get an all-null key."""
    matched_code = when(col("matched_carrier").isNotNull(), col("country_code"))
    offers = matched.withColumns(
        {"matched_code": matched_code, **_vendor_match_columns("c")}
    )
    merged = outer_merge(
        coded_prices,
        offers,
        _CARRIER_KEYS,
        ["matched_code", "matched_carrier"],
        nulls_match=True,
    )
    return merged.select(*THREE_VENDOR_COLUMNS, *_vendor_match_columns("c"))


def add_band_prices(vendor_prices: DataFrame, matched: DataFrame) -> DataFrame:
    """Build the price summary by outer joining the prices from sheets a-c with matched sheet d offers."""
    offers = matched.withColumns(_vendor_match_columns("d"))
    merged = outer_merge(
        vendor_prices,
        offers,
        _CARRIER_KEYS,
        ["country_code", "matched_carrier"],
        nulls_match=True,
    )
    return merged.select(
        *SUMMARY_COLUMNS, *_vendor_match_columns("c"), *_vendor_match_columns("d")
    )


def inexact_matches(prices: DataFrame, vendor: str) -> DataFrame:
    """Return a vendor's distinct offers with a match score below 100 from a stored price table.

    `outscored` is true if another of its offers in that country matched the same carrier with a higher score.
    """
    offers = (
        prices.select(*_vendor_match_columns(vendor))
        .toDF(*MATCH_COLUMNS)
        .filter(col("score").isNotNull())
        .distinct()
    )
    join_keys = ["country_code", "matched_carrier"]
    top_scores = offers.groupBy(*join_keys).agg(F.max("score").alias("top_score"))
    return skew_join(offers.filter(col("score") < 100), top_scores, join_keys).select(
        lit(vendor).alias("sheet"),
        *MATCH_COLUMNS,
        (col("score") < col("top_score")).alias("outscored"),
    )


def with_runner_up(
    matches: DataFrame, candidates: DataFrame, cutoff: float, scorer: Scorer
) -> DataFrame:
    """Replace `clean_name` with `next_carrier` and `next_score`, the best match excluding `matched_carrier`."""
    runner_ups = best_matches(
        matches.withColumnRenamed("score", "first_score"),
        candidates.withColumnRenamed("carrier", "rival"),
        block="country_code",
        name="clean_name",
        label="rival",
        cutoff=cutoff,
        scorer=scorer,
        barred="matched_carrier",
    )
    renamed = runner_ups.withColumnsRenamed(
        {"matched_rival": "next_carrier", "score": "next_score"}
    )
    return renamed.withColumnRenamed("first_score", "score").drop("clean_name")


def build_price_lookup(summary: DataFrame) -> DataFrame:
    """Deduplicate the price summary by network code, keeping the lexicographically smallest row."""
    return (
        summary.filter(col("plmn").isNotNull())
        .groupBy("plmn")
        .agg(F.min(struct(*_SUMMARY_VALUES)).alias("first"))
        .select("plmn", "first.*")
    )


def match_first_known_code(offers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join each `list_offers` row to `lookup` on its first matching code, returned as `matched_plmn`."""
    codes = offers.select(
        "list_row_id", posexplode("codes").alias("position", "matched_plmn")
    )
    matches = (
        skew_join(
            codes, lookup.withColumnRenamed("plmn", "matched_plmn"), ["matched_plmn"]
        )
        .groupBy("list_row_id")
        .agg(
            min_by(struct("matched_plmn", *_SUMMARY_VALUES), "position").alias("first")
        )
        .select("list_row_id", "first.*")
    )
    return offers.drop("codes").join(matches, "list_row_id", "left")


def unlisted_prices(summary: DataFrame, offers: DataFrame) -> DataFrame:
    """Return price summary rows whose network code is null or absent from every `list_offers` code list."""
    listed_codes = offers.select(explode("codes").alias("plmn")).distinct()
    return skew_join(summary, listed_codes, ["plmn"], "left_anti").select(
        *SUMMARY_COLUMNS
    )


def build_price_comparison(summary: DataFrame, offers: DataFrame) -> DataFrame:
    """Join sheet e offers to the other four vendors' prices and append the networks those offers don't list."""
    unlisted = unlisted_prices(summary, offers).withColumn("matched_plmn", col("plmn"))
    return union_by_name(
        match_first_known_code(offers, build_price_lookup(summary)), unlisted
    )


def with_extra_list_columns(comparison: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the remaining sheet e columns to `build_price_comparison` output, using sanitized, unique names."""
    extra_cols = [
        name
        for name in sheets.columns
        if name not in ("row_id", "sheet", "carrier", "plmn", "price")
    ]
    unique_names = make_unique_column_names(
        extra_cols, comparison.columns, prefix="list_"
    )
    details = (
        filter_sheet(sheets, "e")
        .select("row_id", *map(named, extra_cols))
        .toDF("list_row_id", *unique_names)
    )
    return skew_join(comparison, details, ["list_row_id"], "left")


def find_omitted_prices(
    summary: DataFrame, comparison: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Return the distinct price summary rows that `build_price_comparison` omits, with a `reason`.

    The reason is `later_code` if the code isn't the first match in any code list, or `later_row` if
    another row was selected for that code. Each row is joined to the first sheet e offer that lists
    its code, and `undercuts` flags whether any of the row's prices is lower than that offer's.
    """
    listings = list_offers(sheets).select(explode("codes").alias("plmn"), "list_row_id")
    offers = filter_sheet(sheets, "e").select("row_id", "country", "carrier", "price")
    offers = offers.toDF("list_row_id", "list_country", "list_carrier", "price_e")
    first_listing = (
        listings.groupBy("plmn")
        .agg(F.min("list_row_id").alias("list_row_id"))
        .join(offers, "list_row_id")
    )
    included_prices = comparison.filter(col("list_row_id").isNotNull()).select(
        col("matched_plmn").alias("plmn"), struct(*_SUMMARY_VALUES).alias("shown")
    )
    listed_codes = first_listing.join(included_prices.distinct(), "plmn", "left")
    reason = when(isnull("shown"), "later_code").when(
        struct(*_SUMMARY_VALUES) != col("shown"), "later_row"
    )
    other_prices = array_compact(array("price_a", "price_b", "price_c", "band_low"))
    undercuts = coalesce(
        exists(other_prices, lambda price: (price > 0) & (price < col("price_e"))),
        lit(False),
    )
    return (
        skew_join(summary.select(*SUMMARY_COLUMNS).distinct(), listed_codes, ["plmn"])
        .select(
            *SUMMARY_COLUMNS,
            reason.alias("reason"),
            *offers.columns,
            undercuts.alias("undercuts"),
        )
        .filter(col("reason").isNotNull())
    )


def _vendor_match_columns(vendor: str) -> dict[str, Column]:
    return {f"{name}_{vendor}": col(name) for name in MATCH_COLUMNS}


def _with_country_code(offers: DataFrame, networks: DataFrame) -> DataFrame:
    country_lookup = networks.select(
        col("description").alias("country"), "country_code"
    ).distinct()
    return skew_join(offers, country_lookup, ["country"], "left")
