"""Generate small fuzzed datasets full of edge cases and data quality issues.

All names, phone numbers, routes and malformed strings are synthetic. Values are drawn from small
pools to produce duplicate and colliding keys; any value except an id may be null.
"""

import random
from datetime import datetime, timedelta

from tests.books import Books

MAX_INT32 = 2**31 - 1

_GROUPS = [-1, 1, 2, 3, 4, 5, 6, 7]
_INSTALLMENTS = [1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 0, -2, 63, 64, 65, 127, 128, 200]
_BOUNDARY_TIMES = [
    "2024-01-01",
    "2024-04-01",
    "2024-06-30",
    "2024-07-01",
    "2024-10-01",
    "2024-03-10 02:30",
]
_LABELS = [
    "12/A",
    " 7/b",
    "007/A",
    "G/9",
    "1/1/a",
    "",
    "9" * 21,
    "0" * 25 + "3",
    "12/A",
    "١٢",
]
_NAMES = [
    "Dorle Vex",
    " dorle  VEX ",
    "Or_e",
    "orée",
    "x' OR '1'='1",
    '"Ö"\\\n😀',
    "",
    "  ",
    "100%",
]
_PHONES = [
    "555-010-0001",
    "(555) 0100001",
    "0000000",
    "123456",
    "n/a",
    "555 010 0002",
    "١٢٣٤٥٦٧٨",
]
_ROUTES = [
    "panel/banner.save",
    "panel/banner|save",
    "panel/courier.save",
    "panel/skin.save",
    "panel/wallet",
    "panel/banner.save ",
    "panel/ban ner.x|y",
    "save",
    ".save",
    "é😀.\n",
    "",
]
_URLS = [
    "https://shop.example/Blue-Mug/?a=/b#c",
    "http://shop.example",
    "https://shop.example?x/y",
    "/index.php?route=x",
    "/INDEX.php",
    "//blue-mug//",
    "HTTP://shop.example/lamp",
    "lamp#top?x",
    "/lamp/\n",
    "/" + "😀" * 254,
    "/" + "x" * 255,
]
_TRIGGERS = [
    "view/frame/top/before",
    "view//before",
    "controller/basket/basket.add/before",
    "controller/basket/basketXadd/before",
    "model/stock/item/get_all/after",
    "model/stock/item/getXall/after",
    "controller/panel/skin.save/after",
    "VIEW/x/BEFORE",
    "a\nb/before",
]
_STAFF = ["owner", "owner", "manager", "clerk", "Owner"]
_SETTING_KEYS = [
    "banner_status",
    "banner_title",
    "courier_cost",
    "wallet_geo_zone_id",
    "x",
    "",
]


class _RandomDataGenerator(random.Random):
    def row(self, **values) -> dict:
        return {
            name: None if self.random() < 0.04 else value
            for name, value in values.items()
        }

    def several(self, factory, max_size: int) -> list:
        return [
            None if self.random() < 0.05 else factory()
            for _ in range(self.randint(0, max_size))
        ]

    def flag(self) -> int:
        return self.choice([1] * 12 + [0, 0, 2])

    def money(self, max_amount: int) -> str:
        return f"{self.randint(-max_amount * 5, max_amount * 100) / 100:.2f}"

    def time(self) -> datetime:
        if self.random() < 0.25:
            offset = timedelta(microseconds=self.choice([0, 0, -1, 1, 43_200_000_000]))
            return datetime.fromisoformat(self.choice(_BOUNDARY_TIMES)) + offset
        return datetime(2023, 10, 1) + timedelta(
            self.randrange(400), hours=self.choice([0, 6, 18])
        )

    def group(self) -> int:
        return self.choice([*_GROUPS, 1, 1, 2, 2, 99])

    def member(self) -> int:
        return self.choice([1, self.randint(1, 42), self.randint(1, 42)])

    def ticket(self, number_column: str = "tktno") -> dict:
        return {
            number_column: self.randint(1, 3),
            "tkt_suffix": self.choice(["A"] * 6 + ["B", "a", ""]),
        }


def generate_fuzzed_books(seed: int) -> Books:
    """Generate all tables deterministically from `seed`."""
    books, rng = Books(), _RandomDataGenerator(seed)
    _add_roster(books, rng)
    _add_auctions(books, rng)
    _add_transactions(books, rng)
    _add_shop(books, rng)
    for table in (
        "estimates",
        "payouts",
        "running_account",
        "shop_requests",
        "lineitem",
    ):
        books.rows[table] += rng.sample(books.rows[table], len(books.rows[table]) // 5)
        rng.shuffle(books.rows[table])
    return books


def _add_roster(books: Books, rng: _RandomDataGenerator) -> None:
    for name in ["North", "north", " North", "South", "South", "Éast"]:
        area = rng.row(areaname=name, branch_id=rng.randint(1, 2), branch_name="Main")
        books.add("areas", **area, is_active=rng.flag())
    for _ in range(40):
        member = rng.row(
            member_name=rng.choice(_NAMES),
            area_id=rng.randint(1, 7),
            area_name="Old name",
            fcno=rng.randint(1, 4),
            mapped_phone=rng.choice(
                [rng.choice(_PHONES), f"555-020-{rng.randrange(9999):04}"]
            ),
            is_active=rng.flag(),
        )
        books.add("members", **member)
    for group_id in [*_GROUPS, 20, 21]:
        group = rng.row(
            groupno=rng.choice(_LABELS),
            branchid=rng.randint(1, 2),
            branch_name="Main",
            duration=rng.choice([0, 7, 9, 9, 65, 128, 200]),
            emdue=rng.money(900),
            amount=rng.money(90_000),
            is_finished=rng.choice([0, 0, 0, 0, 1]),
            is_active=rng.flag(),
            group_registered_or_not=rng.choice([0, 0, 1]),
            last_auction_date=rng.choice([None, rng.time(), rng.time()]),
            agreements=rng.several(
                lambda: rng.row(id=rng.randint(0, 4), is_active=rng.flag()), 3
            ),
            setups=rng.several(
                lambda: rng.row(firstauctiondate=rng.time(), is_active=rng.flag()), 3
            ),
        )
        books.add("chit_groups", id=group_id, **group)

    def make_advance() -> dict:
        advance_type = rng.choice(["credit", "credit", "Credit", "debit"])
        return rng.row(
            inst_no=rng.randint(0, 3), advance_type=advance_type, is_active=rng.flag()
        )

    for _ in range(130):
        holder = rng.row(
            groupid=rng.group(),
            memberid=rng.member(),
            **rng.ticket(),
            tkt_percentage=rng.choice(
                ["100", "100", "50", "33.33", "0", "999.99", "-12.51"]
            ),
            emdue=rng.money(900),
            active_tkt=rng.choice([1, 1, 1, 1, 1, 0, 0, 2]),
            is_active=rng.flag(),
            late_interest_option=rng.choice("YYYNy"),
            pm_late_fee_perc=rng.choice(["24", "18.37"]),
            npm_late_fee_perc=rng.choice(["12", "9.75", "0"]),
            joinings=rng.several(
                lambda: rng.row(joining_date=rng.time(), is_active=rng.flag()), 2
            ),
            advances=rng.several(make_advance, 3),
            late_fees=rng.several(
                lambda: rng.row(fee_date=rng.time(), amount=rng.money(30)), 3
            ),
        )
        books.add("holders", **holder)
    for _ in range(45):
        previous_holder = rng.choice(books.rows["holders"])
        transfer = rng.row(
            group_member_id=rng.choice([previous_holder["id"], rng.randint(1, 135)]),
            groupid=previous_holder["groupid"],
            old_tktno=rng.choice([previous_holder["tktno"], 9]),
            tkt_suffix=previous_holder["tkt_suffix"],
            newmember_id=rng.choice([previous_holder["memberid"], rng.randint(1, 60)]),
            newmem_joiningdate=rng.time(),
            is_active=rng.flag(),
        )
        books.add("transfers", **transfer)
        if rng.random() < 0.2:
            books.add(
                "transfers", **{**transfer, "newmember_id": 77, "group_member_id": 5}
            )


def _add_auctions(books: Books, rng: _RandomDataGenerator) -> None:
    def make_bid() -> dict:
        return rng.row(
            **rng.ticket(),
            installno=rng.randint(0, 3),
            maxaucdisc=rng.money(9_000),
            is_prizedmember=rng.choice([0, 1]),
            is_active=rng.flag(),
        )

    for _ in range(110):
        estimate = rng.row(
            groupid=rng.group(),
            instno=rng.choice(_INSTALLMENTS),
            auctiondate=rng.time(),
            dueamount=rng.money(900),
        )
        books.add("estimates", **estimate)
        if rng.random() < 0.2:
            books.add("estimates", **{**estimate, "dueamount": rng.money(900)})
        auction = rng.row(
            groupid=rng.group(),
            installno=rng.choice([*_INSTALLMENTS, MAX_INT32]),
            auctiondate=rng.time(),
            dividend=rng.money(300),
            dividend_for=rng.choice(_INSTALLMENTS[:-3]),
            is_active=rng.flag(),
            bids=rng.several(make_bid, 3),
        )
        books.add("auctions", **auction)


def _add_transactions(books: Books, rng: _RandomDataGenerator) -> None:
    for _ in range(260):
        start = rng.choice([*_INSTALLMENTS * 3, -MAX_INT32])
        end = rng.choice(
            [start + rng.choice([0, 0, 0, 1, 2, -1])] * 40 + [70, 9999, MAX_INT32]
        )
        receipt = rng.row(
            group_member_id=rng.randint(1, 135),
            groupid=rng.group(),
            **rng.ticket(),
            installfrom=start,
            installto=end,
            receipt_date=rng.time(),
            credit_value=rng.choice(
                [rng.money(900)] * 8 + ["25000", rng.money(250_000)]
            ),
            is_active=rng.flag(),
        )
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            books.add("receipts", **receipt, **rng.row(entered_at=rng.time()))
    for _ in range(70):
        payout = rng.row(
            groupid=rng.group(),
            **rng.ticket(),
            installment_no=rng.choice(_INSTALLMENTS),
            payout_date=rng.time(),
            debit_value=rng.choice([rng.money(50_000)] * 5 + [None]),
            is_active=rng.flag(),
        )
        books.add("payouts", **payout)
    for _ in range(500):
        holder = rng.choice(books.rows["holders"])
        entry = rng.row(
            group_member_id=holder["id"],
            group_id=rng.choice([holder["groupid"]] * 3 + [-1]),
            member_id=holder["memberid"],
            ticket_no=holder["tktno"],
            tkt_suffix=holder["tkt_suffix"],
            transaction_date=rng.time(),
            credit=rng.choice([None, rng.money(2_000), rng.money(2_000)]),
            debit=rng.choice([None, rng.money(2_000)]),
            is_active=rng.flag(),
            entered_at=rng.time(),
        )
        books.add("running_account", **entry)


def _add_shop(books: Books, rng: _RandomDataGenerator) -> None:
    for product_id in range(1, 13):
        keywords = [
            "blue-mug",
            "Blue-Mug",
            "index.php",
            "",
            f"item-{product_id}",
            " lamp",
        ]
        product = rng.row(
            product_name="Mug",
            is_active=rng.flag(),
            category_ids=rng.several(lambda: rng.randint(1, 9), 4),
            keywords=rng.several(lambda: rng.choice(keywords), 3),
            **{
                code: rng.choice(["", "  ", "\t", " X1 ", "x1"])
                for code in ("sku", "ean", "mpn")
            },
        )
        books.add("shop_products", product_id=product_id, **product)
    books.add(
        "shop_products", product_id=13, keywords=["LAMP"], upc="1", jan="2", isbn="3"
    )

    def make_post_field() -> dict:
        return rng.row(
            setting_key=rng.choice(_SETTING_KEYS), setting_value=rng.choice(_NAMES)
        )

    for request_id in range(1, 400):
        is_staff = rng.random() < 0.6
        request = rng.row(
            requested_at=datetime(2024, 3, 10)
            + timedelta(minutes=5 * rng.randrange(60)),
            store_id=rng.choice([0, 0, None, 1, 2, rng.randint(3, 30)]),
            session_id=rng.choice("abcd"),
            user_group=rng.choice(_STAFF) if is_staff else None,
            url=rng.choice(_URLS),
            route=rng.choice(_ROUTES) if is_staff or rng.random() < 0.4 else None,
            fired=rng.several(lambda: rng.choice(_TRIGGERS), 3),
            setting_group=rng.choice(["banner", "courier"]) if is_staff else None,
            post=rng.several(make_post_field, 5),
        )
        books.add("shop_requests", request_id=request_id, **request)
    for nation_key in range(8):
        books.add("nation", n_nationkey=nation_key, n_regionkey=nation_key % 5)
    for customer_key in range(30):
        books.add(
            "customer", c_custkey=customer_key, **rng.row(c_nationkey=rng.randrange(10))
        )
    for _ in range(80):
        line_item = rng.row(
            l_extendedprice=rng.uniform(1, 999), l_discount=0.05, l_tax=rng.random()
        )
        books.add("lineitem", l_orderkey=rng.randrange(50), **line_item)
