"""Factories for source table rows, with defaults for the columns a test doesn't set."""

from datetime import date, datetime, timedelta
from itertools import count

GB = 2**30

NETWORKS = [
    {
        "mcc": "208",
        "country_code": "FR",
        "description": "France",
        "country_name": "法国",
    },
    {
        "mcc": "214",
        "country_code": "ES",
        "description": "Spain",
        "country_name": "西班牙",
    },
    {
        "mcc": "262",
        "country_code": "DE",
        "description": "Germany",
        "country_name": "德国",
    },
    {
        "mcc": "901",
        "country_code": None,
        "description": "International",
        "country_name": None,
    },
]

_id_counter = count(1)


def parse_timestamp(value: str) -> datetime:
    return datetime.fromisoformat(value)


def make_usage_record(
    gb: float = 1, start: str = "2025-03-10", received: str | None = None, **columns
) -> dict:
    """Build a roaming usage record. Defaults to card "c" and product "p" in France, received at its start time."""
    return {
        "record_id": next(_id_counter),
        "imsi": "c",
        "product_id": "p",
        "mcc": "208",
        "plmn": "20801",
        "up_flux": "0",
        "down_flux": str(int(gb * GB)),
        "is_local": 0,
        "start_time": parse_timestamp(start),
        "duration_s": 60,
        "received_at": parse_timestamp(received or start),
        "usage_year": parse_timestamp(start).year,
        "usage_month": parse_timestamp(start).month,
        "usage_day": parse_timestamp(start).day,
        **columns,
    }


def product(product_id: str = "p", **columns) -> dict:
    """Build a product row. Defaults to a monthly package of 10 GB for 20 USD."""
    return {
        "product_id": product_id,
        "supplier_id": 1,
        "in_flux_package_amount": 10.0,
        "billing_cycle": "1月",
        "package_price": 20.0,
        "balance_currency": "USD",
        "balance_rate": 1.0,
        "settle_accounts_rate": 1.0,
        "package_type": 0,
        **columns,
    }


def cards(*cycles: tuple[str, str, str, str]) -> dict[str, list[dict]]:
    """Build card_billing and card_cycles rows from (imsi, product_id, cycle start, cycle end) tuples."""
    return {
        "card_billing": [
            {"imsi": imsi, "product_id": product_id}
            for imsi, product_id, _, _ in cycles
        ],
        "card_cycles": [
            {
                "imsi": imsi,
                "cycle_time": parse_timestamp(start),
                "cycle_end_time": parse_timestamp(end),
            }
            for imsi, _, start, end in cycles
        ],
    }


def make_ended_cycle(imsi: str, product_id: str, start: str, next_start: str) -> dict:
    return {
        "imsi": imsi,
        "product_id": product_id,
        "cycle_time": parse_timestamp(start),
        "next_cycle_time": parse_timestamp(next_start),
    }


def make_fee_tier(
    start: float | None, end: float | None, fee: float | None, **columns
) -> dict:
    """Build a fee tier row. Defaults to a per-GB fee for product "p" in France."""
    tier = {"flux_start_val": start, "flux_finish_val": end, "flux_fee": fee}
    return {
        "fee_id": next(_id_counter),
        "product_id": "p",
        "mccs": "208",
        "flux_unit": "GB",
        **tier,
        **columns,
    }


def make_offer(
    sheet: str,
    carrier: str | None,
    plmn: str | None = None,
    price: float | None = None,
    **columns
) -> dict:
    """Build a price sheet row. The country defaults to France."""
    values = {"sheet": sheet, "carrier": carrier, "plmn": plmn, "price": price}
    return {"row_id": next(_id_counter), "country": "France", **values, **columns}


def days(country, num_days, usage_fn, **columns):
    """Build daily rows for a country. `usage_fn` and each value in `columns` are functions of the day index."""
    defaults = {
        "peak": 7,
        "active_devices": 5,
        "new_orders": 1,
        "price_index": 1.0,
        "is_holiday": 0,
        "signal_score": 5.0,
    }
    dates = [date(2024, 11, 1) + timedelta(days=i) for i in range(num_days)]
    return [
        {
            "country_code": country,
            "stat_year": day.year,
            "stat_month": day.month,
            "stat_day": day.day,
            **defaults,
        }
        | {
            name: value_fn(i)
            for name, value_fn in {"usage_gb": usage_fn, **columns}.items()
        }
        for i, day in enumerate(dates)
    ]
