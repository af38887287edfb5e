"""Small random tables with many nulls, duplicates, ties, boundary dates and malformed strings.

All values are synthetic, and the invalid ones are intentional.
"""

import random
from datetime import date, datetime, time, timedelta

from rxloom.sources.schemas import TRADE_PAYLOAD

BOUNDARY_DAYS = [date.fromisoformat(text) for text in """
        1900-01-01 2018-10-03 2018-10-04 2018-12-31 2019-01-01 2020-02-29 2020-12-31 2021-01-18
        2021-03-31 2021-04-01 2021-05-31 2021-06-01 2021-06-29 2021-06-30 2021-07-01 2022-01-01
    """.split()]
AMOUNTS = ["0", "1", "1", "2", "-1", "0.5", "0.0001", "-2.5", "12.3457", "99999.9999"]
SHARES = ["1", "1", "0.5", "0.999", "0.9989", "0.3333", "40", "-1"]
FACTORS = ["1", "2", "0.5", "0.3333", "0.0001", "0", "-1"]
QUANTITY_TEXTS = [
    *[
        "0",
        "0",
        "1",
        "2",
        "3",
        "7",
        "-1",
        "+4",
        "0.5",
        "1.5",
        "2.4999",
        "-0.5",
        " 3 ",
        "007",
    ],
    *[
        "",
        "  ",
        "N/A",
        "1e2",
        "1.",
        ".5",
        "1.23456",
        "1,000",
        "5\n",
        "\t5",
        "٣",
        "999999999999.5",
    ],
]
DATE_TEXTS = [
    "",
    "2021-02-30",
    "2021-6-1",
    "2021-06-01 ",
    "2021-06-01\n",
    "0000-00-00",
    "soon",
]
PERIODS = [
    "01152021",
    "01152021 ",
    "12312020",
    "02292020",
    "02292021",
    "1152021",
    "",
    " ",
    "total",
]
MONTHS = ["202101", "202101 ", "202102", "202002", "202013", "202100", "20211", ""]
SITES = [
    "OPT-1",
    "dip-2",
    "KRN-A-1",
    "Total",
    "1,043",
    "$5",
    "1053e2",
    "12B",
    "",
    "-x",
    "É-1",
    "𝒳",
]
PHARMACIES = ["OPT", "OPT", "DIP", "TWT", "KRN", "ZZZ", ""]
STATUSES = [
    *["Shipped"] * 4,
    *["Pending"] * 4,
    *[
        "Discontinued",
        "Discontinued",
        "Approved",
        "Denied",
        "Cancelled",
        "Transferred",
        "Lost",
        "",
    ],
]
SUB_STATUSES = [
    "Appeal",
    "Patient Contact",
    "Physician Contact",
    "Missing Information",
    "Etc",
    "",
]
PACK_CODES = ["00000000011", "00000000022", "0000000003x"]
RAW_PACK_CODES = PACK_CODES * 4
RAW_PACK_CODES += [
    "11",
    "22",
    "000000000011",
    "0000-0000-022",
    "1-1",
    "",
    "-",
    "9" * 13,
]
PRODUCT_KEYS = ["1", "1", "01", "2", "2", "3k", "700000000001", ""]
PRODUCTS = [1840, 6300, 1, 2, 3]
FEEDS = [1, 2, 3, 4, 5, 209, 210, 314, 999]
OUTLETS = ["1", "2", "3", "4", "o5", "1^INS1", "2^Ins2", ""]
CLASSES = ["C1", "C2", "S1"]
ORG_TYPES = ["Clinic", "Hospital", "Retail"]
METHODS = [
    "rx match outlet",
    "Matched to org",
    "RX MATCH\nAFF HCP",
    "geographic",
    "outlet match",
]


class EdgeCaseTables:
    """Seeded row generator for all source tables; ``size`` scales the row counts."""

    def __init__(self, seed: int, size: int = 100):
        self.random = random.Random(seed)
        self.size = size

    def tables(self) -> dict[str, list[dict]]:
        return {
            "staged_sales": self.rows(self.sale, 3),
            "pack_feed": self.rows(self.pack_row, 1),
            "indication_feed": self.rows(self.indication_row, 1),
            "weekly_feed": self.rows(self.weekly_row, 1),
            "outlet_xref": self.rows(self.identifier, 0.4),
            "org_edges": self.rows(self.edge, 0.5),
            "entity_master": [self.entity(entity_id) for entity_id in range(24)],
            "trade_history": self.with_ids(self.rows(self.version, 1.5), "history_id"),
            "trade_overrides": self.rows(self.override, 1),
            "site_inventory": self.rows(self.stock_report, 6),
            "status_log": self.with_ids(self.rows(self.status, 10), "status_id"),
            "lookups": self.lookups(),
        }

    def rows(self, row_factory, scale: float) -> list[dict]:
        rows = [row_factory() for _ in range(round(self.size * scale))]
        return rows + self.random.sample(rows, len(rows) // 10)

    def with_ids(self, rows: list[dict], name: str) -> list[dict]:
        ids = self.random.sample(range(-5, len(rows) + 20), len(rows))
        return [row | {name: row_id} for row, row_id in zip(rows, ids)]

    def pick(self, values, nulls: float = 0.05):
        return None if self.random.random() < nulls else self.random.choice(values)

    def spelled(self, values, nulls: float = 0.05) -> str | None:
        text = self.pick(values, nulls)
        return text and self.random.choice(
            [text, text, text.lower(), text.upper(), f"{text}  "]
        )

    def day(self, nulls: float = 0.05) -> date | None:
        recent_date = date(2021, 7, 10) - timedelta(days=self.random.randrange(200))
        return self.pick(
            [recent_date, recent_date, self.random.choice(BOUNDARY_DAYS)], nulls
        )

    def load_time(self) -> datetime:
        return datetime.combine(
            self.day(nulls=0), self.random.choice([time.min, time.max])
        )

    def date_text(self) -> str | None:
        return self.pick(
            [str(self.day(nulls=0))] * 8 + [self.random.choice(DATE_TEXTS)]
        )

    def entity_id(self) -> int | None:
        return self.pick(range(30))

    def sale(self) -> dict:
        return {
            "row_id": self.random.randrange(50),
            "source_transaction_id": self.pick(["a", "b", "-1"]),
            "feed_id": self.pick(FEEDS),
            "product_id": self.pick([*PRODUCTS, 0]),
            "measure_id": self.pick(range(4)),
            "channel_id": self.pick(range(5)),
            "program_id": self.pick(range(4)),
            "transaction_date": self.day(),
            "qty": self.pick(AMOUNTS),
            "entity_id": self.entity_id(),
            "entity_type": self.pick([1, 1, 2, 2, 3]),
            "is_excluded": self.pick([0, 0, 0, 1]),
            "product_code": self.spelled(RAW_PACK_CODES),
            "dose_units": self.pick(AMOUNTS),
            "confidence_level": self.spelled(["High", "Medium", "Low", "Unsure"]),
            "loaded_at": self.load_time(),
        }

    def pack_row(self) -> dict:
        return {
            "account_id": self.spelled(
                [*OUTLETS, 'a|"b"\nc', "x\r\ny", "\\", "#1", "\n"]
            ),
            "subcategory": self.spelled([*CLASSES, "Z9"]),
            "time_period": self.pick(PERIODS),
            "product_code": self.spelled(RAW_PACK_CODES),
            "pack_units": self.pick(AMOUNTS),
            "subcategory_code": self.spelled(CLASSES[:2]),
        }

    def indication_row(self) -> dict:
        return {
            "outlet_id": self.spelled(OUTLETS),
            "month_id": self.pick(MONTHS),
            "product_code": self.spelled(RAW_PACK_CODES),
            "units": self.pick(AMOUNTS),
            "indication": self.spelled(["Lung", "Renal"]),
            "indication_share": self.pick(SHARES),
            "subcat": self.spelled(CLASSES[:1]),
            "split_method": self.spelled(METHODS),
        }

    def weekly_row(self) -> dict:
        return {
            "feed_id": self.pick([3, 3, 3, 3, 999]),
            "transaction_date": self.day(),
            "qty": self.pick(AMOUNTS),
            "product_group": self.spelled([*PRODUCT_KEYS, "0700000000001"]),
            "outlet_number": self.spelled(OUTLETS[:5]),
            "ins_number": self.spelled(["NS1", "NS2", "XX1", ""], nulls=0.5),
            "outlet_subcat_code": self.spelled(CLASSES),
        }

    def identifier(self) -> dict:
        return {
            "entity_id": self.entity_id(),
            "provider_identifier": self.spelled(OUTLETS),
            "feed_id": self.pick([11, 12, 13, 14]),
        }

    def edge(self) -> dict:
        return {
            "child_id": self.entity_id(),
            "parent_id": self.entity_id(),
            "child_type": self.spelled(
                ["Outlet", "Outlet", "Account", "Prescriber", "Prescriber"]
            ),
            "override_flag": self.pick([-1, 0, 1], nulls=0.3),
            "primary_flag": self.spelled(["Y", "Y", "N"]),
        }

    def entity(self, entity_id: int) -> dict:
        return {
            "entity_id": entity_id,
            "entity_type": self.random.choice([1, 2, 2]),
            "entity_name": self.spelled([f"Entity {entity_id}"]),
            "org_type": self.spelled(ORG_TYPES),
            "parent_id": self.pick(range(4), nulls=0.2),
            "grandparent_id": self.pick(range(2), nulls=0.2),
            "is_restricted": self.spelled(["Y", "N", "N", "N"]),
            "customer_id": self.pick([f"C{entity_id}"]),
        }

    def version(self) -> dict:
        payload_values = self.random.choice(
            [("ab", "c"), ("A", "bc"), ("abc", None), ("abc ", "")]
        )
        sale_values = self.random.choice(
            [
                ("Brand", "2021-01-31", "1", "10.5"),
                ("Brand", "2021-01-31", "1", "10.5"),
                ("brand ", "2021-02-01", " -2.5 ", ""),
                ("Émé", self.date_text(), self.pick(QUANTITY_TEXTS), "x"),
                (None, None, None, None),
            ]
        )
        return {
            "src_id": self.pick([0] * 10 + list(range(self.size // 4))),
            "distributor": self.pick(["North", "NORTH"]),
            "loaded_at": self.load_time(),
            **dict(zip(TRADE_PAYLOAD, payload_values)),
            **dict(
                zip(("brand", "sale_date", "qty_units", "amount_current"), sale_values)
            ),
        }

    def override(self) -> dict:
        return {
            "src_id": self.pick([0, 0, 1, 999]),
            "ref_history_id": self.pick(range(2 * self.size)),
        }

    def stock_report(self) -> dict:
        return {
            "site": self.spelled(SITES),
            "inv_date": self.date_text(),
            "product_code": self.pick(["11", "11", "11 ", "22"]),
            "qty_sold": self.pick(QUANTITY_TEXTS),
            "qty_on_hand": self.pick(QUANTITY_TEXTS),
            "qty_received": self.pick(QUANTITY_TEXTS),
            "loaded_at": self.load_time(),
        }

    def status(self) -> dict:
        return {
            "patient_id": self.pick([0] * 10 + list(range(self.size // 4))),
            "pharmacy": self.spelled(PHARMACIES),
            "referral_date": self.pick([date(2020, 12, 23)] * 3 + [self.day(nulls=0)]),
            "status_date": self.day(),
            "status": self.spelled(STATUSES),
            "sub_status": self.spelled(SUB_STATUSES),
            "record_type": self.spelled(["Status", "Status", "Dispense"]),
            "transfer_to": self.spelled(PHARMACIES, nulls=0.2),
            "loaded_at": self.load_time(),
        }

    def lookups(self) -> list[dict]:
        def make_entries(name: str, count: int, **column_factories) -> list[dict]:
            return [
                {
                    "list_name": name,
                    **{
                        column: factory()
                        for column, factory in column_factories.items()
                    },
                }
                for _ in range(count)
            ]

        def any_of(*values):
            choose = self.spelled if isinstance(values[0], str) else self.pick
            return lambda: choose(values)

        def pick_factor():
            return self.pick(FACTORS, nulls=0.2)

        pick_label = any_of("One", "Two")
        pick_flag = any_of("Y", "Y", "Y", "N")
        pick_market = any_of("MM", "EC", "EC", "OC", "", None)
        feeds = {
            1: ("import_feed", "[landing].[dbo].[pack_feed]", "Packs"),
            2: ("import_feed", "dbo.indication_feed", "Load bio_disp_daily"),
            3: ("import_feed", "weekly_feed", "Load BIO-DISP Weekly"),
            4: ("import_feed", "a.oc_feed", "Load BIO_DISP"),
            5: ("import_feed", "a.admin_feed", "Administrations"),
            6: ("import_feed", "b.admin_feed", "Administrations again"),
            209: ("import_feed", "weekly_feed.old", "BIO_DISP_209"),
            11: ("master_feed", "dbo.pack_feed", "ddd packs"),
            12: ("master_feed", "dbo.indication_feed", "Outlets, DDD"),
            13: ("master_feed", "dbo.weekly_feed", "Weekly"),
            14: ("master_feed", "x.dbo.pack_feed", "Licences"),
        }
        feed_entries = [
            {
                "list_name": name,
                "code_id": feed_id,
                "code": self.spelled([code]),
                "label": label,
            }
            for feed_id, (name, code, label) in feeds.items()
        ]
        return [
            *feed_entries,
            *self.random.sample(feed_entries, 2),
            *make_entries(
                "channel", 4, code_id=any_of(1, 2, 3), label=any_of("DDD", "Retail")
            ),
            *make_entries("measure", 3, code_id=any_of(0, 1, 2), label=pick_label),
            *make_entries("program", 3, code_id=any_of(0, 1, 2), label=pick_label),
            *make_entries("product", 6, product_id=any_of(*PRODUCTS), label=pick_label),
            *make_entries("pharmacy", 6, code=any_of(*PHARMACIES), label=pick_label),
            *make_entries("subcategory", 4, code=any_of(*CLASSES), label=pick_label),
            *make_entries(
                "subcat_rule",
                25,
                code=any_of(*CLASSES),
                market=pick_market,
                flag=pick_flag,
            ),
            *make_entries("account_rule", 4, code=any_of(*ORG_TYPES), flag=pick_flag),
            *make_entries(
                "pack_ref", 3, code=any_of(*PACK_CODES), product_key=any_of("1", "2")
            ),
            *make_entries(
                "pack_map",
                3,
                code=any_of(*PACK_CODES),
                label=pick_label,
                factor=pick_factor,
            ),
            *make_entries(
                "pack_ref",
                5,
                code=any_of(*RAW_PACK_CODES),
                product_key=any_of(*PRODUCT_KEYS),
            ),
            *make_entries(
                "pack_map",
                5,
                code=any_of(*RAW_PACK_CODES),
                label=pick_label,
                factor=pick_factor,
            ),
            *make_entries("calendar", 200, date_value=self.day),
            *make_entries(
                "market_product",
                30,
                product_id=any_of(*PRODUCTS),
                product_key=any_of(*PRODUCT_KEYS),
                brand=any_of("Marnovex", "Marnovex", "Quillara", "Ostrelimab", "Other"),
                market=pick_market,
                flag=pick_flag,
                factor=pick_factor,
            ),
        ]
