"""A small synthetic marketplace dataset that covers the data quality issues possible in the raw tables.

Values are sampled from short lists, so ties and exact threshold values are common. Orders fall on a small set of
dates that includes the start and end of every reporting period.
"""

import hashlib
from datetime import timedelta
from random import Random

from tests.support import at

PURCHASE_TIMES = [
    "2016-09-03 23:59:59.999999",
    "2016-09-04 00:00:00",
    "2016-12-31 23:30:00",
    "2017-01-01 00:30:00",
    "2017-02-28 12:00:00",
    "2017-03-15 12:00:00",
    "2017-04-01 00:00:00",
    "2017-05-20 08:00:00",
    "2017-06-30 23:59:59",
    "2017-07-01 09:00:00",
    "2017-10-17 10:00:00",
    "2017-11-24 18:00:00",
    "2018-01-10 07:00:00",
    "2018-02-14 15:00:00",
    "2018-04-19 23:59:59",
    "2018-04-20 00:00:00",
    "2018-06-19 11:00:00",
    "2018-07-18 23:00:00",
    "2018-07-19 01:00:00",
    "2018-08-01 00:00:00",
    "2018-08-18 14:00:00",
    "2018-08-31 23:59:59",
    "2018-09-17 16:00:00",
    "2018-10-14 12:00:00",
    "2018-10-16 23:59:59",
    "2018-10-17 12:00:00",
]
STATUSES = ["delivered"] * 14 + [
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "canceled ",
    "",
    None,
]
CITY_STATE_PAIRS = [
    *[("São Paulo", "SP")] * 6,
    (" SÃO PAULO\t", "sp\N{NO-BREAK SPACE}"),
    ("campinas", "SP"),
    ("rio", "RJ"),
    ("rio", " rj"),
    ("bonito", "PR"),
    ("bonito", "BA"),
    ("", "BA"),
    ("\N{EM SPACE}", "BA"),
    (None, "RJ"),
    ("rio", None),
    (None, None),
]
CATEGORIES = [
    "casa",
    "casa",
    "casa",
    "Casa",
    "jardim",
    "livros",
    "éter",
    "zinco",
    "uncategorized",
    None,
]
ZIP_PREFIXES = ["01310", "01311", "13000", "20000", "40000", "69000", "99999", None]
PRICES = [10.0, 19.99, 0.1, 0.2, 40.0, 50.0, 100.0, 180.0, 0.0, -10.0, None]
REVIEW_MESSAGES = [
    None,
    None,
    "",
    " ",
    "adorei 😍",
    'o tal "reforçado"\r\nrasgou, \\ na hora',
    "MAIS OU MENOS\n",
]

REVIEW_HEADER = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp"
)
REVIEW_RECORDS = [
    'r1,o1,5,,"linha um\r\nlinha ""dois"", \\fim ",2018-01-02 03:04:05,',
    '"r2","o2","","", espaço ,,2018-02-28 00:00:00',
    "r3,o3,-1,t,m,2016-02-29 23:59:59,2018-01-01 00:00:00",
]
# Deliberately corrupted records.
BAD_REVIEW_RECORDS = [
    "r4,o4,five,,,,",
    "r4,o4,4.5,,,,",
    "r5,o5,1,,,2018-02-30 00:00:00,",
    "r5,o5,1,,,,2018-01-01",
    "r6,o6,1,,,",
    "r7,o7,1,,,,,",
    'r8,o8,1,,"never closed,,',
    'r9,o9,1,,stray"quote",,',
    'r9,o9,1,,"closed"early,,',
]


def generate_dirty_marketplace(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    customers = [
        {
            "customer_id": f"c{n:03}",
            "customer_unique_id": f"u{rng.randrange(130)}",
            **_generate_address(rng, "customer"),
        }
        for n in range(200)
    ]
    orders = [_generate_order(rng, f"o{n:03}") for n in range(420)]
    order_items = [
        item
        for n in range(440)
        for item in _generate_order_items(rng, f"o{n:03}", bulk=n in (5, 6, 7, 8))
    ]
    files = _generate_landing_files(rng)
    return {
        "customers_raw": customers,
        "sellers_raw": [
            {"seller_id": f"s{n:02}", **_generate_address(rng, "seller")}
            for n in range(24)
        ],
        "products_raw": [_generate_product(rng, f"p{n:02}") for n in range(70)],
        "orders_raw": orders,
        "order_items_raw": _add_duplicates(rng, order_items),
        "order_payments_raw": _add_duplicates(
            rng,
            [
                row
                for n in range(445)
                for row in _generate_payments(rng, f"o{n:03}", order_items)
            ],
        ),
        "order_reviews_raw": _add_duplicates(
            rng, [_generate_review(rng) for _ in range(450)]
        ),
        "order_updates": _add_duplicates(
            rng, [_generate_order_update(rng, update_id) for update_id in range(150)]
        ),
        "geolocation_raw": _add_duplicates(rng, _generate_geolocations(rng)),
        "marketing_spend_raw": _generate_bookings(Random(seed)),
        "product_category_translation_raw": [
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in [
                ("casa", "house"),
                ("casa", "home"),
                ("jardim", "home"),
                ("jardim", "home"),
                ("livros", None),
                ("éter", "zinco"),
                (None, "nothing"),
            ]
        ],
        "landing_files": files,
        "load_metadata": _add_duplicates(rng, _generate_load_history(files)),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 20 + 1)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_address(rng: Random, column_prefix: str) -> dict:
    city, state = rng.choice(CITY_STATE_PAIRS)
    return {
        f"{column_prefix}_zip_code_prefix": rng.choice(ZIP_PREFIXES),
        f"{column_prefix}_city": city,
        f"{column_prefix}_state": state,
    }


def _generate_skewed_id(rng: Random, id_format: str, mean: float) -> str | None:
    return rng.choice(
        [id_format.format(int(rng.expovariate(1 / mean)))] * 30 + ["unknown", None]
    )


def _generate_product(rng: Random, product_id: str) -> dict:
    size_columns = (
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_name_lenght",
    )
    return {
        "product_id": product_id,
        "product_category_name": rng.choice(CATEGORIES),
        "product_photos_qty": rng.choice([1, 3, None]),
        "product_weight_g": rng.choice(
            [0.0, 499.0, 500.0, 2000.0, 10000.0, 100001.0, None]
        ),
        **{name: rng.choice([10.0, 20.5, 30.0, 0.0, None]) for name in size_columns},
    }


def _generate_order(rng: Random, order_id: str) -> dict:
    purchased_at = at(rng.choice(PURCHASE_TIMES))

    def sample_timestamp(*hour_offsets: float | None):
        offset = rng.choice(hour_offsets)
        return None if offset is None else purchased_at + timedelta(hours=offset)

    return {
        "order_id": order_id,
        "customer_id": _generate_skewed_id(rng, "c{:03}", 60),
        "order_status": rng.choice(STATUSES),
        "order_purchase_timestamp": sample_timestamp(*[0] * 25, None),
        "order_approved_at": sample_timestamp(1, 30, None),
        "order_delivered_carrier_date": sample_timestamp(48, None),
        "order_delivered_customer_date": sample_timestamp(
            *[100] * 8,
            -25,
            -23,
            23,
            191.99,
            192,
            263.99,
            264,
            360,
            528,
            744,
            366 * 24,
            None,
            None,
        ),
        "order_estimated_delivery_date": sample_timestamp(*[240] * 12, None),
    }


def _generate_order_items(rng: Random, order_id: str, bulk: bool) -> list[dict]:
    return [
        {
            "order_id": order_id,
            "order_item_id": rng.choice([position] * 9 + [1]),
            "product_id": (
                f"p{rng.randrange(66):02}"
                if bulk
                else _generate_skewed_id(rng, "p{:02}", 6)
            ),
            "seller_id": _generate_skewed_id(rng, "s{:02}", 3),
            "shipping_limit_date": rng.choice([at("2018-01-01 00:00:00.000123"), None]),
            "price": rng.choice(PRICES * 20 + [10000.0, 10000.01]),
            "freight_value": rng.choice([0.0, 10.0, 20.0, 0.01, 7.35, -0.01, None]),
        }
        for position in range(
            1, 1 + (70 if bulk else rng.choice([0, 1, 1, 1, 2, 2, 3, 5]))
        )
    ]


def _generate_payments(
    rng: Random, order_id: str, order_items: list[dict]
) -> list[dict]:
    amounts = [
        (item["price"], item["freight_value"])
        for item in order_items
        if item["order_id"] == order_id
    ]
    total = sum(sum(pair) for pair in amounts if None not in pair) + rng.choice(
        [0, 0, 0, 0.01, -0.02, 9.99, -10]
    )
    return [
        {
            "order_id": order_id,
            "payment_sequential": rng.choice([1, 2, 3, None]),
            "payment_type": rng.choice(
                [
                    "credit_card",
                    " Credit_Card\t",
                    "boleto",
                    "VOUCHER",
                    "barter",
                    "",
                    None,
                ]
            ),
            "payment_installments": rng.choice([0, 1, 3, 10, None]),
            "payment_value": None if value is None else round(value, 2) + 0.0,
        }
        for value in rng.choice(
            [[total], [total], [total], [total - 5, 5], [total, None], [None], []]
        )
    ]


def _generate_review(rng: Random) -> dict:
    created_at = at(rng.choice(PURCHASE_TIMES))
    return {
        "review_id": f"r{rng.randrange(900)}",
        "order_id": f"o{rng.randrange(450):03}",
        "review_score": rng.choice([5, 5, 5, 5, 5, 4, 4, 4, 3, 3, 2, 1, 0, 10, None]),
        "review_comment_title": rng.choice([None, "título"]),
        "review_comment_message": rng.choice(REVIEW_MESSAGES),
        "review_creation_date": rng.choice([created_at, created_at, created_at, None]),
        "review_answer_timestamp": rng.choice(
            [created_at, created_at, created_at, None]
        ),
    }


def _generate_order_update(rng: Random, update_id: int) -> dict:
    order = _generate_order(rng, f"o{rng.randrange(360, 440):03}")
    if rng.random() < 0.4:
        order["order_purchase_timestamp"] = at(PURCHASE_TIMES[-1]) + timedelta(
            hours=rng.choice([-72, -71, 0, 1, 30])
        )
    return {
        "update_id": update_id,
        "updated_at": at("2018-10-20") + timedelta(days=rng.randrange(3)),
        **order,
    }


def _generate_geolocations(rng: Random) -> list[dict]:
    centres = [
        (-23.5, -46.6),
        (-23.6, -46.7),
        (-22.0, -47.0),
        (-22.9, -40.2),
        (-13, -38.5),
        (-3, -60),
    ]
    return [
        {
            "geolocation_zip_code_prefix": prefix,
            "geolocation_lat": lat,
            "geolocation_lng": lng + rng.random() / 3,
        }
        for prefix, (centre_lat, lng) in zip(ZIP_PREFIXES, centres)
        for lat in (
            centre_lat,
            centre_lat + 0.1,
            centre_lat - 0.3,
            30 - centre_lat,
            None,
        )
    ]


def _generate_landing_files(rng: Random) -> list[dict]:
    def make_review_file(*records: str) -> tuple[str, str]:
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        text = rng.choice(["", "\N{BYTE ORDER MARK}", line_end]) + line_end.join(
            [REVIEW_HEADER, *records]
        )
        return "order_reviews.csv", text + rng.choice(["", line_end])

    files = [
        *(
            make_review_file(*rng.sample(REVIEW_RECORDS, count))
            for count in (0, 1, 2, 3, 3)
        ),
        *(make_review_file(REVIEW_RECORDS[2], record) for record in BAD_REVIEW_RECORDS),
        ("order_reviews.csv", None),
        ("order_reviews.csv", ""),
        ("coupons.csv", "code,discount\nA,5\n"),
        ("coupons.csv", '"code","discount"\r\nB,6\r\nC,'),
        ("vouchers.csv", "code,discount\nA,5\n"),
        ("coupons.csv.tmp", "code,discount\nD,7\n"),
        ("notes.csv", 'note\n""\n \n'),
        (
            "product_category_name_translation.csv",
            "product_category_name,product_category_name_english\ncasa,home",
        ),
    ]
    return [
        {
            "file_id": file_id,
            "source_file": f"landing/drop-{file_id}/{name}",
            "arrived_at": at("2018-05-01") + timedelta(days=rng.randrange(4)),
            "content": content,
        }
        for file_id, (name, content) in enumerate(files + rng.sample(files, 12))
    ]


def _generate_bookings(rng: Random) -> list[dict]:
    spend_records = [
        {
            "spend_id": spend_id,
            "month": rng.choice([None, *(at(time).date() for time in PURCHASE_TIMES)]),
            "channel": rng.choice(["search", " Social", None]),
            "customer_state": rng.choice(CITY_STATE_PAIRS)[1],
            "spend": rng.choice(PRICES),
            "customers_acquired": rng.choice([1, 2, 3, 7, 0, -1, None]),
        }
        for spend_id in range(70)
    ]
    return _add_duplicates(rng, spend_records)


def _generate_load_history(files: list[dict]) -> list[dict]:
    known_hash = hashlib.md5(b"code,discount\nA,5\n").hexdigest()
    entries = [
        ("coupons_raw", "2018-01-01 00:00:00", known_hash, "SUCCESS"),
        (
            "order_reviews_raw",
            "2018-10-18 01:00:00",
            hashlib.md5(files[1]["content"].encode()).hexdigest(),
            "FAILED",
        ),
        ("orders_raw", "2018-10-17 02:00:00", None, "SUCCESS"),
        ("orders_raw", "2018-01-01 00:00:00", known_hash, "SUCCESS"),
        ("customers_raw", "2018-10-17 01:59:59", None, "SUCCESS"),
        ("sellers_raw", "2018-10-16 02:00:00", None, "SUCCESS"),
        ("products_raw", "2018-10-16 01:59:59", None, "SUCCESS"),
        ("geolocation_raw", "2018-10-19 00:00:00", None, "SUCCESS"),
    ]
    return [
        {
            "load_id": "1",
            "table_name": table,
            "source_file": "gone.csv",
            "rows_loaded": 1,
            "load_timestamp": at(time),
            "file_hash": file_hash,
            "status": status,
        }
        for table, time, file_hash, status in entries
    ]
