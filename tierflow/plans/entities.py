"""The four entities of the chain. A sale names a shop (franchise) and usually a customer; a shop names a supplier.

Each is a function because column expressions need a running session.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cache, partial

from pyspark.sql import Column

from tierflow.functions.parsing import to_decimal, to_double, to_id, to_instant, to_int
from tierflow.functions.text import (
    blank_to_null,
    canonical_name,
    keep_last_chars,
    lower_case,
    title_case,
    translate,
    upper_case,
)
from tierflow.functions.times import DAY, utc_day
from tierflow.operators import rules
from tierflow.operators.conform import Entity

# The chain's vocabulary: accepted codes, the shape of an email, other names for countries and the sales regions.
CARD_BRANDS = ("VISA", "MASTERCARD", "AMEX")
SHOP_SIZES = ("S", "M", "L", "XL", "XXL")
APPROVAL_FLAGS = ("Y", "N")
GENDERS = ("male", "female")
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
COUNTRY_ALIASES = {
    "US": "United States",
    "USA": "United States",
    "U.S.A.": "United States",
    "UK": "United Kingdom",
}
REGIONS = {
    "United States": "North America",
    "Canada": "North America",
    "Japan": "Asia",
    "Australia": "Oceania",
    "Netherlands": "Europe",
    "Germany": "Europe",
    "Sweden": "Europe",
    "Italy": "Europe",
    "France": "Europe",
}
EARLIEST_SALE = datetime(2020, 1, 1, tzinfo=timezone.utc)

# The source columns that hold a number or a time as text, and how each is read.
COLUMN_PARSERS = {
    "longitude": to_double,
    "latitude": to_double,
    "datetime": to_instant,
    "quantity": to_int,
    "unitprice": partial(to_decimal, precision=10),
    "totalprice": partial(to_decimal, precision=12),
}


def normalize_country(column: Column | str) -> Column:
    """The one spelling of a country that the clean tables use."""
    return canonical_name(column, COUNTRY_ALIASES)


def country_to_region(country: Column | str) -> Column:
    """The sales region of a clean country; null if it belongs to none."""
    return translate(country, REGIONS)


def _trim_columns(*names: str) -> dict[str, Column]:
    return {name: blank_to_null(name) for name in names}


def _parse_column(name: str) -> Column:
    return COLUMN_PARSERS[name](name)


@cache
def suppliers() -> Entity:
    """Suppliers. Their size is not checked, and an unapproved supplier is still a valid one."""
    return Entity(
        name="suppliers",
        source="raw_suppliers",
        description="The current version of each supplier and the main ingredient it delivers",
        key=["supplier_id"],
        ids=["supplierid"],
        columns={
            "supplier_id": to_id("supplierid"),
            "supplier_name": blank_to_null("name"),
            "ingredient": lower_case("ingredient"),
            **_trim_columns("continent", "city", "district"),
            "size": upper_case("size"),
            "approved": upper_case("approved"),
            "longitude": _parse_column("longitude"),
            "latitude": _parse_column("latitude"),
        },
        rules=[
            rules.not_null("supplier_id"),
            rules.not_null("supplier_name"),
            rules.not_null("ingredient"),
            rules.one_of("approved_valid", "approved", APPROVAL_FLAGS),
            rules.valid_coordinates("coordinates_in_range", "latitude", "longitude"),
        ],
    )


@cache
def franchises() -> Entity:
    """Shops. An unknown supplier only warns, since rejecting the shop would reject all its sales too."""
    return Entity(
        name="franchises",
        source="raw_franchises",
        description="The current version of each shop, with its sales region",
        key=["franchise_id"],
        ids=["franchiseid", "supplierid"],
        columns={
            "franchise_id": to_id("franchiseid"),
            "franchise_name": blank_to_null("name"),
            **_trim_columns("city", "district", "zipcode"),
            "country": normalize_country("country"),
            "size": upper_case("size"),
            "longitude": _parse_column("longitude"),
            "latitude": _parse_column("latitude"),
            "supplier_id": to_id("supplierid"),
        },
        derived={"region": country_to_region("country")},
        rules=[
            rules.not_null("franchise_id"),
            rules.not_null("franchise_name"),
            rules.not_null("country"),
            rules.one_of("size_valid", "size", SHOP_SIZES),
            rules.valid_coordinates("coordinates_in_range", "latitude", "longitude"),
        ],
        warnings=[rules.known("supplier_known", "supplier_id", suppliers())],
    )


@cache
def customers() -> Entity:
    """Customers. Their street address goes no further than the raw table and the quarantine."""
    return Entity(
        name="customers",
        source="raw_customers",
        description="The current version of each customer",
        key=["customer_id"],
        ids=["customerid"],
        columns={
            "customer_id": to_id("customerid"),
            "first_name": title_case("first_name"),
            "last_name": title_case("last_name"),
            "email": lower_case("email_address"),
            **_trim_columns("phone_number", "city", "state"),
            "country": normalize_country("country"),
            **_trim_columns("continent", "postal_zip_code"),
            "gender": lower_case("gender"),
        },
        rules=[
            rules.not_null("customer_id"),
            rules.matches("email_valid", "email", EMAIL_PATTERN),
            rules.one_of("gender_valid", "gender", GENDERS, optional=True),
        ],
    )


@cache
def transactions() -> Entity:
    """Till sales. Guests have no customer; a missing shop fails its own rule only, not the lookup as well."""
    return Entity(
        name="transactions",
        source="raw_transactions",
        description="The current version of each till sale of one product, in US dollars",
        key=["transaction_id"],
        ids=["transactionid", "customerid", "franchiseid"],
        day="txn_date",
        columns={
            "transaction_id": to_id("transactionid"),
            "customer_id": to_id("customerid"),
            "franchise_id": to_id("franchiseid"),
            "txn_ts": _parse_column("datetime"),
            "product": blank_to_null("product"),
            "quantity": _parse_column("quantity"),
            "unit_price": _parse_column("unitprice"),
            "total_price": _parse_column("totalprice"),
            "payment_method": upper_case("paymentmethod"),
            "card_last4": keep_last_chars("cardnumber"),
        },
        derived={"txn_date": utc_day("txn_ts")},
        sensitive=["cardnumber"],
        rules=[
            rules.not_null("transaction_id"),
            rules.not_null("franchise_id"),
            rules.known("franchise_known", "franchise_id", franchises(), optional=True),
            rules.known("customer_known", "customer_id", customers(), optional=True),
            rules.not_null("product"),
            rules.between("quantity_in_range", "quantity", 1, 100),
            rules.positive("unit_price_positive", "unit_price"),
            rules.equals_product(
                "total_price_matches", "total_price", "quantity", "unit_price"
            ),
            rules.within_time_range(
                "txn_ts_in_range", "txn_ts", EARLIEST_SALE, allowance=DAY
            ),
            rules.one_of("payment_method_valid", "payment_method", CARD_BRANDS),
        ],
    )


@cache
def shipments() -> Entity:
    """Deliveries of an ingredient from a supplier to a shop, for warehouses that ask for them."""
    return Entity(
        name="shipments",
        source="raw_shipments",
        description="The current version of each shipment of an ingredient to a shop, with its cost in US dollars",
        key=["shipment_id"],
        ids=["shipmentid", "franchiseid", "supplierid"],
        columns={
            "shipment_id": to_id("shipmentid"),
            "franchise_id": to_id("franchiseid"),
            "supplier_id": to_id("supplierid"),
            "quantity": _parse_column("quantity"),
            "total_price": _parse_column("totalprice"),
        },
        rules=[
            rules.not_null("shipment_id"),
            rules.known("franchise_known", "franchise_id", franchises()),
            rules.positive("quantity_positive", "quantity"),
            rules.positive("total_price_positive", "total_price"),
        ],
        warnings=[rules.known("supplier_known", "supplier_id", suppliers())],
    )


def optional_entities() -> dict[str, Entity]:
    """The further entities that a warehouse can take on by name."""
    return {entity.name: entity for entity in [shipments()]}


def all_entities() -> list[Entity]:
    """The four entities, parents before children."""
    return [suppliers(), franchises(), customers(), transactions()]
