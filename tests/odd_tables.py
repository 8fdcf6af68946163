"""A small edge-case dataset: nulls, duplicates, ties, name collisions, and one skewed order with a third of all lines.

All data, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from aislewise.schemas import TABLE_SCHEMAS
from tests.support import arrow_table, utc_time, make_fact, make_header, make_line

PRODUCT_NAMES = [
    "Banana",
    "banana",
    "Milk, Whole",
    "",
    " padded ",
    'say "cheese"',
    "back\\slash",
    "two\r\n\0lines",
    "Inconnu",
]
PRODUCT_NAMES += ["caf\u00e9", "cafe\u0301", "\U0001f33f tea", "\uff5e wave", None]
DEPARTMENTS = [
    "greengrocer",
    "Greengrocer",
    "crèmerie",
    "baker's shelf",
    "grains, pulses",
    None,
]
BOUNDARY_TIMESTAMPS = [
    utc_time(text)
    for text in ("01-31 23:59:59", "02-01 00:00:00", "03-31 23:59:59", "04-01 00:00:00")
]
INVALID_UTF8_PAYLOAD = b'{"order_id":1,"product_id":2,"n":"\xe9"}'
MALFORMED_PAYLOADS = [
    None,
    b"",
    b'{"order_id": 1',
    b"[1]",
    INVALID_UTF8_PAYLOAD,
    b'{"order_id":1}',
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_facts(seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    facts = []
    for order_id in range(260):
        user_id = 7 if order_id % 2 else rng.randrange(12)
        order_time = rng.choice(
            [
                *BOUNDARY_TIMESTAMPS,
                *[utc_time("03-01 00:00:00") + timedelta(hours=rng.randrange(1400))]
                * 12,
            ]
        )
        for position in range(
            rng.choice([1, 1, 2, 3, 8]) if order_id > 2 else 50 + order_id
        ):
            product_id = min(rng.randrange(160), rng.randrange(160))
            product_attributes = [
                (
                    PRODUCT_NAMES[product_id % 13]
                    if product_id < 30
                    else f"item {product_id}"
                ),
                "fruit",
            ]
            product_attributes += [
                DEPARTMENTS[0 if product_id > 40 else product_id % 5]
            ]
            name, aisle, department = (
                ["Inconnu"] * 3 if rng.random() < 0.05 else product_attributes
            )
            is_inconsistent = order_id > 2 and rng.random() < 0.05
            facts.append(
                make_fact(
                    event_time=order_time
                    + timedelta(seconds=rng.choice([0, 0, 1, 90_000])),
                    order_id=order_id,
                    user_id=user_id + is_inconsistent,
                    order_number=order_id % 17,
                    dow=order_id % 8,
                    hour=order_id % 25 + is_inconsistent,
                    product_id=product_id,
                    add_to_cart_order=position,
                    reordered=rng.choice([0, 0, 1, 1, 1, 2]),
                    product_name=name,
                    aisle=aisle,
                    department=department,
                )
            )
    facts += [facts[-1]] * (len(facts) // 2) + [make_fact(order_id=999, user_id=99)]
    rng.shuffle(facts)
    return facts


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)

    def maybe_replace(value, replacement=None):
        return value if rng.random() < 0.9 else replacement

    def random_timestamp():
        return utc_time("05-11 22:00:00") + timedelta(
            minutes=30 * rng.randrange(8), milliseconds=rng.choice([0, 0, 1])
        )

    def random_payload():
        fields = {
            "order_id": rng.randrange(250, 290),
            "product_id": maybe_replace(rng.randrange(40), "007"),
        }
        fields |= {
            "reordered": maybe_replace(1, "1"),
            "channel": rng.choice(["app", "App", "télé", "", None, 3]),
        }
        return json.dumps(
            fields
            | {
                "add_to_cart_order": maybe_replace(
                    255, rng.choice([256, None, -1, 1.5])
                )
            }
        )

    headers = [
        make_header(
            header_id,
            maybe_replace(rng.randrange(250, 285)),
            user_id=maybe_replace(rng.randrange(5, 16)),
            eval_set=rng.choice(["prior", "prior", "", " ", None]),
            order_dow=maybe_replace(3),
            loaded_at=random_timestamp(),
        )
        for header_id in rng.sample(range(70), 70)
    ]
    lines = [
        make_line(
            maybe_replace(rng.randrange(250, 290)),
            maybe_replace(rng.randrange(170)),
            event_time=maybe_replace(random_timestamp()),
        )
        for _ in range(200)
    ]
    csv = [
        "reordered,note,product_id,order_id\r",
        '1,"a, ""b""",3,251',
        "",
        "0,,4",
        '"",x,"5","252"\r',
        "1,,n/a,253",
    ]
    files = {
        "a.csv": csv,
        "b.json": [random_payload() for _ in range(20)] + ["{", "\r"],
        "c.csv.tmp": csv,
        "d.CSV": csv,
    }
    file_lines = [
        (name, n, utc_time("05-22 08:00:00"), text)
        for name in files
        for n, text in enumerate(files[name], 1)
    ]
    facts = make_edge_case_facts(seed)

    def random_product_and_timestamp():
        """Return a product ID and a timestamp that often exactly matches one of the product's sales."""
        sale = rng.choice(facts)
        time_offset = timedelta(
            days=rng.choice([0, 0, rng.randrange(-9, 30)]),
            microseconds=rng.choice([0, 0, 1]),
        )
        return maybe_replace(
            sale["product_id"], rng.choice([None, 500])
        ), maybe_replace(sale["event_time"] + time_offset)

    stock_levels = [
        (
            row_id,
            product_id,
            rng.randrange(2),
            maybe_replace(rng.randrange(-1, 6)),
            counted_at,
        )
        for row_id, (product_id, counted_at) in enumerate(
            2 * [random_product_and_timestamp() for _ in range(150)]
        )
    ]
    deliveries = [
        (
            row_id,
            product_id,
            maybe_replace(rng.randrange(-1, 6)),
            maybe_replace(rng.choice(BOUNDARY_TIMESTAMPS)),
            received_at,
        )
        for row_id, (product_id, received_at) in enumerate(
            random_product_and_timestamp() for _ in range(200)
        )
    ]
    raw_user_ids = [
        "7",
        " 7 ",
        "+007",
        "-7",
        "99",
        "12345",
        "",
        None,
        "7.0",
        "7\n",
        "\t7",
        "1" * 19,
        "٧",
    ]
    return {
        "order_facts": facts,
        "stock_levels": stock_levels,
        "deliveries": deliveries,
        "order_headers": headers,
        "order_lines": lines + lines[:20],
        "line_messages": [
            (
                offset % 3,
                offset,
                random_timestamp(),
                maybe_replace(
                    random_payload().encode(), rng.choice(MALFORMED_PAYLOADS)
                ),
            )
            for offset in range(200)
        ],
        "order_file_lines": [
            *file_lines,
            *file_lines[:3],
            ("headless.csv", 2, utc_time("05-22 09:00:00"), "251,3"),
        ],
        "products": [
            (
                n,
                PRODUCT_NAMES[n % len(PRODUCT_NAMES)],
                maybe_replace(n % 4),
                maybe_replace(n % 7),
            )
            for n in range(35)
        ],
        "aisles": [(0, "fruit"), (1, "milk, cream "), (2, None)],
        "departments": list(enumerate(DEPARTMENTS)),
        "recommendation_requests": [
            (n, utc_time("05-02 10:00:00"), text, [None, 3, 12, 99][n % 4])
            for n, text in enumerate(raw_user_ids)
        ],
    }
