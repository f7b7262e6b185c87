"""Edge-case source rows. All values, including the corrupted text, are synthetic test data."""

from tests.landing import (
    make_change,
    customer,
    order,
    make_order_line,
    sale,
    shop,
    make_supplier,
)

_MAX_ID = 2**63 - 1


def _make_sale(key, ingested_at="2024-05-31", **overrides):
    return sale(key, ingested_at, **{"franchiseid": -1, "customerid": -1, **overrides})


EDGE_CASE_ROWS = [
    # Suppliers: a collision with the unknown-member id, duplicate coordinates, a polar location and a late arrival.
    make_supplier(-1),
    make_supplier(-2, name=" Twin ", ingredient="OATS", approved=" y"),
    make_supplier(-3, ingredient="ice", longitude="-180", latitude="90", size="xs"),
    make_supplier(-4, "2024-05-20", ingredient="salt", approved="N"),
    make_supplier(-5, latitude="NaN"),
    make_supplier(
        None, name=None, ingredient=None, approved=None, longitude=None, latitude=None
    ),
    # A shop that reverts to its first supplier, has conflicting versions in one batch, then gets an invalid update.
    shop(-1, supplierid=-1),
    shop(-1, "2024-04-02 09:00", supplierid=-2),
    shop(-1, "2024-04-02 10:00", supplierid=-1),
    shop(-1, "2024-04-03", supplierid=-1, size="l"),
    shop(-1, "2024-04-03", supplierid=-1, size="xl"),
    shop(-1, "2024-04-04", size="huge"),
    # Nearby shops across the antimeridian and at the pole, with a missing region, missing city or unknown supplier.
    shop(
        -2,
        longitude="179.999",
        latitude="0",
        country="u.s.",
        city=None,
        supplierid=None,
    ),
    shop(
        -3,
        "2024-05-10",
        longitude="-179.999",
        latitude="0",
        country=" uk ",
        supplierid=-4,
    ),
    shop(-4, longitude="0", latitude="89.999", country="côte d'ivoire", supplierid=-5),
    shop(
        _MAX_ID,
        longitude="180",
        latitude="89.999",
        name='"Pole", 北\\\n',
        supplierid=-3,
    ),
    shop(-5, latitude="90.0001"),
    shop(None, name="  ", country=""),
    # Customers: one person under three ids, another with a similar name, and emails that narrowly fail validation.
    customer(-1, first_name="mary-ann  JO", last_name="o'neil", phone_number="(01) 23"),
    customer(
        -2,
        "2024-04-03",
        email_address=" C-1@EXAMPLE.COM",
        phone_number="9-9",
        gender=" FEMALE",
    ),
    customer(_MAX_ID, phone_number="99", first_name="änä"),
    customer(-3, phone_number="000", first_name=None, country=None),
    customer(-3, "2024-05-02", phone_number="000", email_address="c@localhost"),
    customer(-4, email_address="c@localhost"),
    customer(-5, email_address="c@example.com\n"),
    customer(None, email_address=None, gender="?"),
    # Sales: duplicates, a correction that changes shop and date, an invalid update, a conflict and boundary values.
    *[_make_sale(-1, "2024-04-02")] * 3,
    _make_sale(-1, "2024-05-02", franchiseid=-2, datetime="2024-04-05T23:30:00-02:00"),
    _make_sale(-1, "2024-05-03", quantity="0"),
    _make_sale(-2, product="bun"),
    _make_sale(-2, product="Bun\t"),
    _make_sale(
        -3, "2024-04-02", franchiseid=-3, customerid=-2, datetime="2024-04-03 00:00:00"
    ),
    _make_sale(-4, "2024-04-02", datetime="2024-04-03 00:00:00.000001"),
    _make_sale(-5, datetime="2020-01-01", cardnumber="12", customerid=None),
    _make_sale(-6, datetime="2019-12-31 23:59:59", cardnumber=None),
    _make_sale(
        -7,
        quantity="+100",
        unitprice="99999999.99",
        totalprice="9999999999.00",
        cardnumber="0000 1111 ",
    ),
    _make_sale(
        -8,
        quantity=" 2\t",
        unitprice="1.005",
        totalprice="2.02e0",
        note='say "hi" \\ \x01 🥐',
    ),
    _make_sale(
        -9,
        quantity="2147483648",
        unitprice="1e9",
        totalprice="NaN",
        datetime="02/04/2024",
    ),
    _make_sale(
        -10,
        quantity="1.0",
        price="0.004",
        datetime="2024-02-30 10:00:00",
        paymentmethod="cash",
    ),
    _make_sale(-11, franchiseid=-5, customerid=-4),
    _make_sale(-12, customerid=-4),
    _make_sale(-13, franchiseid=-99, customerid=-99),
    _make_sale(-14, datetime="2024-04-02 10:00:00", product="🥐"),
    _make_sale(-15, datetime="2024-04-02 10:30:00.000001", product="Ａ"),
    _make_sale(_MAX_ID, franchiseid=_MAX_ID, customerid=_MAX_ID),
    *[
        _make_sale(
            None,
            price=None,
            franchiseid=None,
            customerid=None,
            datetime=None,
            product=None,
            quantity=None,
        )
    ]
    * 2,
    # Change feed: a no-op rewrite, a reinsert after a delete, an update of a missing key and invalid change types.
    make_change(-9, "insert", -1),
    make_change(-9, "insert", -1),
    make_change(-9, "insert", -2),
    make_change(-9, "insert", None),
    make_change(-8, "delete", -1),
    make_change(-8, "insert", -1),
    make_change(-8, "delete", -2),
    make_change(-7, "insert", -2, product="Tart"),
    make_change(-6, "update", -3),
    make_change(-5, "INSERT", -4),
    make_change(-5, "insert", -5),
    make_change(-4, "upsert", -1),
    # Order lines: an order without a date, versions without a ship date, and discounts on and beyond the limit.
    order(-1),
    order(-2, day=None),
    make_order_line(-1, "2024-03-31"),
    make_order_line(-1, None, l_partkey=9),
    make_order_line(-1, l_discount=0.1),
    make_order_line(-1, l_discount=float("nan")),
    make_order_line(-2, l_partkey=None),
    make_order_line(-3),
    make_order_line(None, l_linenumber=None, l_discount=None),
]
