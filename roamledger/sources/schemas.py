"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USAGE_RECORDS = schema_of(
    record_id=BIGINT,
    imsi=TEXT,
    product_id=TEXT,
    mcc=TEXT,
    plmn=TEXT,
    up_flux=TEXT,
    down_flux=TEXT,
    is_local=INT,
    start_time=TIMESTAMP,
    duration_s=INT,
    received_at=TIMESTAMP,
    usage_year=INT,
    usage_month=INT,
    usage_day=INT,
)

# Partition columns for usage records.
USAGE_MONTH = ["usage_year", "usage_month"]
USAGE_DAY = [*USAGE_MONTH, "usage_day"]

SIM_PRODUCTS = schema_of(
    product_id=TEXT,
    supplier_id=BIGINT,
    in_flux_package_amount=DOUBLE,
    billing_cycle=TEXT,
    package_price=DOUBLE,
    package_price_withusd=DOUBLE,
    balance_currency=TEXT,
    balance_rate=DOUBLE,
    settle_accounts_rate=DOUBLE,
    package_type=INT,
)

NETWORK_COUNTRIES = schema_of(
    mcc=TEXT, country_code=TEXT, description=TEXT, country_name=TEXT
)

CARD_BILLING = schema_of(imsi=TEXT, product_id=TEXT)

CARD_CYCLES = schema_of(imsi=TEXT, cycle_time=TIMESTAMP, cycle_end_time=TIMESTAMP)

CYCLE_HISTORY = schema_of(
    imsi=TEXT, product_id=TEXT, cycle_time=TIMESTAMP, next_cycle_time=TIMESTAMP
)

FEE_TIERS = schema_of(
    fee_id=BIGINT,
    product_id=TEXT,
    mccs=TEXT,
    flux_fee=DOUBLE,
    flux_start_val=DOUBLE,
    flux_finish_val=DOUBLE,
    flux_unit=TEXT,
)

PRICE_SHEETS = schema_of(
    row_id=BIGINT,
    sheet=TEXT,
    country=TEXT,
    carrier=TEXT,
    plmn=TEXT,
    price=DOUBLE,
    network_types=TEXT,
    band_low=DOUBLE,
    band_mid=DOUBLE,
    band_high=DOUBLE,
)

COUNTRY_SPELLINGS = schema_of(country=TEXT, country_code=TEXT)

COUNTRY_DAYS = schema_of(
    country_code=TEXT,
    stat_year=INT,
    stat_month=INT,
    stat_day=INT,
    usage_gb=DOUBLE,
    peak=BIGINT,
    active_devices=BIGINT,
    new_orders=BIGINT,
    price_index=DOUBLE,
    is_holiday=INT,
    signal_score=DOUBLE,
)

SIM_STOCK = schema_of(
    stock_id=BIGINT,
    product_id=TEXT,
    product_name=TEXT,
    country_code=TEXT,
    package_size=DOUBLE,
    unit_cost_usd=DOUBLE,
    is_local=INT,
    pooling=INT,
    supplier=TEXT,
    imsi_num=BIGINT,
)

PURCHASE_PLANS = schema_of(
    plan_id=BIGINT,
    country_code=TEXT,
    assumed_usage_gb=DOUBLE,
    assumed_peak=DOUBLE,
    inflate_factor=DOUBLE,
    spare_product_id=TEXT,
    plan_lines=ArrayType(schema_of(product_id=TEXT, cards=BIGINT)),
)

SOURCE_SCHEMAS = {
    "usage_records": USAGE_RECORDS,
    "sim_products": SIM_PRODUCTS,
    "network_countries": NETWORK_COUNTRIES,
    "card_billing": CARD_BILLING,
    "card_cycles": CARD_CYCLES,
    "cycle_history": CYCLE_HISTORY,
    "fee_tiers": FEE_TIERS,
    "price_sheets": PRICE_SHEETS,
    "country_spellings": COUNTRY_SPELLINGS,
    "country_days": COUNTRY_DAYS,
    "sim_stock": SIM_STOCK,
    "purchase_plans": PURCHASE_PLANS,
}
