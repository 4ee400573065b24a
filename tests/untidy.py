"""A small retail dataset with every data quality issue that the jobs are expected to handle.

All names, tax ids and addresses, and all the deliberately corrupted text, are made up for the tests.
"""

import random
from datetime import datetime, timedelta

from tillstone.defaults import FORECAST_PRODUCT, RECOMMENDATION_PRODUCT
from tillstone.sources.layouts import EXPECTED_COLUMNS

UNPARSABLE_NUMBERS = [
    None,
    "",
    "NaN",
    "12,50",
    "1e3",
    "+4",
    ".5",
    "5.",
    "1.2345",
    "\t2",
    "3\n",
    "٣",
]
EDGE_CASE_NUMBERS = [*UNPARSABLE_NUMBERS, " 7 ", "-0.50", "0", "-3"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-01",
    "2025-03-01T10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "1899-12-31 23:59:59",
    "2200-01-01 00:00:00",
    "2025-03-01 10:00:00\n",
    " 2025-03-09 02:30:00 ",
    "2025-12-31 23:59:59",
    "2026-01-01 00:00:00",
]
LINE_BREAKS = ["two\nlines", "crlf\r\nhere", "cr\ronly"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "b", c',
    *LINE_BREAKS,
    "back\\slash\\",
    "#1",
    "007",
    "🌊",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " \t",
    "Straße",
    "STRASSE\N{NO-BREAK SPACE}",
    'Rope, "long"',
    "two\nlines",
    " padded ",
    "\\N",
]
STATUSES = (
    ["paid"] * 8 + ["confirmed"] * 4 + ["cancelled", "draft", "PAID", "paid ", "", None]
)
CHANNELS = ["pos"] * 5 + ["web", "web", "POS", " pos", "", None, "all", "unknown"]

FILE_CORRUPTIONS = [
    lambda text: "",
    lambda text: "\N{BYTE ORDER MARK}",
    lambda text: "\r\n" + text,
    lambda text: '"' + text.replace('"', ""),
    lambda text: '"id"x' + text[2:],
    lambda text: text.splitlines()[0] + "\n\n\r\n",
    lambda text: text + '\n"never closed',
    lambda text: text + '\n"closed" too early\n',
    lambda text: text + "\nshort,record",
    lambda text: text + "\n \n",
    lambda text: text.replace("id,", " ,", 1),
    lambda text: "ID,id,id," + text,
    lambda text: "key" + text[2:],
]


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, heavily skewed toward one customer, one order and one variant."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.1):
        return rng.choice(replacements) if rng.random() < probability else value

    def random_timestamp(start=datetime(2023, 6, 1), days=1090):
        return maybe_replace(
            str(start + timedelta(hours=12 * rng.randrange(2 * days))),
            EDGE_CASE_TIMESTAMPS,
        )

    def random_amount():
        return maybe_replace(
            rng.choice(["10.00", "10.01", "25.5", "999.90", "1000.00", "-40.05"]),
            EDGE_CASE_NUMBERS,
        )

    def random_match_key(templates, cardinality, placeholders):
        return maybe_replace(
            rng.choice(templates).format(rng.randrange(cardinality)), placeholders, 0.3
        )

    def make_order(order_id):
        return {
            "id": order_id,
            "order_number": maybe_replace(f"N-{order_id}", EDGE_CASE_TEXTS),
            "channel": rng.choice(CHANNELS),
            "customer_id": maybe_replace(
                rng.randrange(-2, 40), [None, 5, 5, 5, 2**40], 0.3
            ),
            "location_id": rng.choice([1, 1, 2, 3, None]),
            "status": rng.choice(STATUSES),
            **{
                name: random_amount()
                for name in ("subtotal", "discount_amount", "total")
            },
            **{name: random_timestamp() for name in ("placed_at", "created_at")},
            "updated_at": random_timestamp(datetime(2026, 5, 1), days=3),
        }

    product_ids = [*range(-1, 44), 2**41]
    names = {
        1: FORECAST_PRODUCT,
        2: f"\t{FORECAST_PRODUCT.upper()} ",
        3: RECOMMENDATION_PRODUCT.lower(),
    }
    names[43] = RECOMMENDATION_PRODUCT
    products = [
        {
            "id": product_id,
            "name": names.get(product_id)
            or maybe_replace(f"Product {product_id}", EDGE_CASE_NAMES, 0.4),
            "description": rng.choice(EDGE_CASE_TEXTS),
            "category_id": maybe_replace(product_id % 20, [None, 99]),
            "is_active": maybe_replace("TRUE", ["FALSE", "true", None], 0.3),
        }
        for product_id in product_ids
    ]
    variants = [
        {
            "id": n,
            "product_id": n % 40 - 1,
            "sku": maybe_replace(f"S{n}", EDGE_CASE_TEXTS),
            "is_active": "TRUE",
        }
        for n in range(70)
    ]
    variants += [
        {"id": 70, "product_id": None},
        {"id": 71, "product_id": 500},
        {"id": 72, "product_id": 2**41},
    ]
    orders = [make_order(order_id) for order_id in range(400)]
    items = [
        {
            "id": item_id,
            "order_id": maybe_replace(rng.randrange(420), [None, 7, 7]),
            "product_variant_id": maybe_replace(
                rng.randrange(72), [None, 900, 2, 2, 2, 2], 0.3
            ),
            "quantity": maybe_replace(
                rng.choice(["1", "1", "2", "2.0", "0.125", "-1", "12"]),
                EDGE_CASE_NUMBERS,
            ),
            "line_total": random_amount(),
        }
        for item_id in range(1300)
    ]
    # The only buyer of the last product has bought nothing else.
    orders.append(
        {
            "id": 1000,
            "customer_id": 77,
            "status": "paid",
            "placed_at": "2026-02-03 10:00:00",
        }
    )
    items.append(
        {"id": 2000, "order_id": 1000, "product_variant_id": 72, "quantity": "1"}
    )
    updates = [
        {
            **make_order(maybe_replace(rng.randrange(340, 420), [350], 0.3)),
            "update_id": n,
        }
        for n in range(200)
    ]

    def make_payment(payment_id, order):
        has_regular_timestamp = order["placed_at"] not in EDGE_CASE_TIMESTAMPS
        return {
            "id": payment_id,
            "order_id": maybe_replace(order["id"], [None, 5000]),
            "amount": maybe_replace(order.get("total"), [random_amount()], 0.4),
            "status": maybe_replace("paid", ["PAID", "failed", None], 0.2),
            "paid_at": (
                random_timestamp(
                    datetime.fromisoformat(order["placed_at"]) - timedelta(days=1), 9
                )
                if has_regular_timestamp
                else random_timestamp()
            ),
        }

    payments = [
        make_payment(payment_id, rng.choice(orders)) for payment_id in range(500)
    ]
    customers = [
        {
            "id": customer_id,
            "legal_name": rng.choice(EDGE_CASE_TEXTS),
            "tax_id": random_match_key(
                ["{}", "0{}", "{}-.", "n {}"], 40, ["000", "n/d", None]
            ),
            "email": random_match_key(
                ["{}@x.test", " {}@X.TEST"], 60, ["sem email", None]
            ),
            "created_at": random_timestamp(),
        }
        for customer_id in range(-2, 80)
    ]
    parent_ids = {0: None, 10: 12, 11: 10, 12: 11, 13: 12, 14: 14, 15: 404}
    text_values = ["azul"] * 30 + [
        " AZUL ",
        "azúl",
        "azu",
        "azuul",
        "zaul",
        "a",
        "🌊azul",
        "n/d",
        "",
        None,
    ]
    values_by_attribute = {
        1: text_values,
        2: ["2", "2.0", "3", *EDGE_CASE_NUMBERS],
        3: ["true"] * 20 + ["False", "ture", "tru", "A definir"],
    }
    attribute_values = [
        {
            "product_variant_id": rng.randrange(70),
            "attribute_id": attribute_id,
            "value": rng.choice(values_by_attribute.get(attribute_id, text_values)),
        }
        for attribute_id in [1, 1, 1, 2, 3, 3, 4, 5, 9] * 60
    ]
    stock = [
        {
            "product_variant_id": rng.randrange(75),
            "location_id": rng.randrange(2),
            "quantity_on_hand": maybe_replace(
                str(rng.randrange(-3, 9)), EDGE_CASE_NUMBERS
            ),
            "updated_at": random_timestamp(days=1),
        }
        for _ in range(200)
    ]
    tables = {
        "shop_orders": orders,
        "order_items": items + rng.choices(items, k=60),
        "order_updates": updates + rng.choices(updates, k=20),
        "payments": payments + rng.choices(payments, k=40),
        "customers": customers,
        "products": products,
        "product_variants": variants,
        "categories": [
            {
                "id": n,
                "name": rng.choice(EDGE_CASE_TEXTS),
                "parent_category_id": parent_ids.get(n, n - 1),
            }
            for n in range(19)
        ],
        "attribute_defs": [
            {"id": 1, "name": "Shade", "data_type": "text"},
            {"id": 2, "name": "depth (cm)", "data_type": "number"},
            {"id": 3, "name": "floats", "data_type": "boolean"},
            {"id": 4, "name": "shade", "data_type": "Number"},
            {"id": 5},
        ],
        "variant_attribute_values": attribute_values,
        "stock_levels": stock + stock[:20],
    }
    return {**tables, "landing_files": _generate_landing_files(tables, rng)}


def format_csv(table: str, rows: list[dict], line_terminator: str = "\n") -> str:
    """Format rows as valid CSV text with the table's expected header."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text

    records = [
        EXPECTED_COLUMNS[table],
        *([row.get(name) for name in EXPECTED_COLUMNS[table]] for row in rows),
    ]
    return "".join(
        ",".join(map(format_field, record)) + line_terminator for record in records
    )


def _generate_landing_files(
    tables: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    files = {
        ("d00", "_notes.csv"): 'a.b,`c`,"d\ne"\n1,2"3,\n',
        ("d01", "Orders.csv"): "x\n1\n",
        ("d01", ".csv"): 'x\n""\n',
        ("d02", "old/orders.csv"): "x\n1\n",
        ("d02", "zz never sound.csv"): "x,X\n1,2\n",
        ("only strays", "PAYMENTS.CSV"): "x\n",
    }
    for index, corrupt in enumerate([*FILE_CORRUPTIONS, None, None, None]):
        table_to_corrupt = list(EXPECTED_COLUMNS)[index % len(EXPECTED_COLUMNS)]
        for table in EXPECTED_COLUMNS:
            rows = tables.get(table) or tables["shop_orders"]
            text = format_csv(
                table, rng.choices(rows, k=40), rng.choice(["\n", "\r\n"])
            )
            valid_text = rng.choice(
                [text, "\N{BYTE ORDER MARK}" + text, text.rstrip("\r\n"), text + "\n\n"]
            )
            files[f"d{index:02}", f"{table}.csv"] = (
                corrupt(text) if corrupt and table == table_to_corrupt else valid_text
            )
    del files["d14", "products.csv"]
    return [
        {"file_id": file_id, "folder": folder, "file_name": name, "content": content}
        for file_id, ((folder, name), content) in enumerate(files.items())
    ]
