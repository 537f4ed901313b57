"""Small source tables in which nearly every row is an edge case.

All values are synthetic, including the account names, password hashes and malformed request bodies.
They are sampled from low-cardinality domains, so duplicates, ties, conflicts and hot keys are common.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

TEXTS = [
    None,
    "",
    " ",
    "Red Harbor",
    "red harbor II",
    "RED",
    "100% Blue",
    "50%",
    "a_b",
    "a\\b",
    "Ünïcode Ёж",
    "ёж",
    "two\nlines",
    "tab\tstop",
    "🎬 reel",
    "\uff5e wave",
    "(a+b)*",
    "banana bandana",
    "N/A",
    "\\N",
    "Ann Lee",
    "ann lee",
]
SEARCH_PATTERNS = [
    None,
    "",
    "%",
    "_",
    "%_%_",
    "red",
    "RED ",
    "r_d",
    "red%ii",
    "100\\%",
    "0\\",
    "\\\\",
    "\\r\\ed",
    "a\\_b",
    "ЁЖ",
    "o_l",
    "_ reel",
    "(a+b)*",
    "ana",
    "an%an%an%an",
    "ann lee",
    "Ann",
    "harbour",
    "rod",
    "blu e",
    "wars",
    "ёжи",
    "zzz",
]
WORDS = ["red", "blue", "war", "love", "ёж", "sea", "sky", "a"]
GENRE_LISTS = [
    None,
    "",
    "Drama",
    "Drama",
    "Drama,Crime",
    "Crime,Drama",
    "Drama,Drama",
    "Action,,Drama",
    " Drama",
    "Action,",
    ",",
    "Action,Crime,Drama",
    "x" * 51,
]
CATEGORIES = [
    "actor",
    "actor",
    "actress",
    "actress",
    "director",
    "self",
    "stock_footage",
    "Actor",
    None,
]
REQUEST_BODIES = [
    None,
    "",
    " ",
    "7",
    "null",
    "[]",
    "{}",
    '{"name":"Tea"}',
    '{"name":"Tea","description":" é\\n"}',
    '{"name":5}',
    '{"name":"a","name":"b"}',
    '{"name":"a","name":null}',
    '{"Name":"x","description":"d"}',
    '[{"name":"x"}]',
    '{"n\\u0061me":"\\"q\\""}',
    '{"a":{"name":"x"},"name":""}',
    '{"name":"x",}',
    '{"name":"x"} y',
    "xxx",
]
REQUEST_PATHS = [
    *(
        f"/api/categories/{category_id}"
        for category_id in (1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, "007", "x", "9" * 19)
    ),
    "/api/categories",
    "/api/categories",
    "//api//categories//2/",
    "/api/categories/3\u00a0",
    "api/categories/1",
    "/api/products/1",
    "/api/products/4",
    "/api/products/99",
    "/api/orders/2",
    "/api/orders/0",
    "/api/orders/14",
    "/api",
    "",
    "\u3000",
    None,
]
USER_IDS = range(1, 13)


class _SkewedRandom(Random):
    """Random generator of skewed data: a third of the IDs are the hot key, and some are orphaned foreign keys."""

    def title(self) -> str:
        return f"t{0 if self.random() < 1 / 3 else self.randrange(44)}"

    def person(self) -> str:
        return f"n{0 if self.random() < 1 / 3 else self.randrange(33)}"

    def user(self) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(1, 14)

    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def listing(self, make_item) -> str | None:
        return self.maybe(
            ",".join(
                self.maybe(make_item()) or self.choice(["", "y" * 51])
                for _ in range(self.randrange(4))
            )
        )

    def moment(self) -> datetime:
        """Return a timestamp near the end of February, the spring DST transition, or mid-March."""
        start = self.choice(
            [
                datetime(2025, 2, 28, 22),
                datetime(2025, 3, 9, 0),
                datetime(2025, 3, 14, 22),
            ]
        )
        return start + timedelta(
            minutes=15 * self.randrange(18), microseconds=self.choice([0, 0, 0, 1])
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_catalog_tables(rng: _SkewedRandom) -> dict[str, list]:
    maybe, choice = rng.maybe, rng.choice
    tables_allowing_duplicates = {
        "title_akas": [
            (rng.title(), maybe(choice([1, 2])), choice(TEXTS), maybe("DK"))
            for _ in range(50)
        ],
        "title_crew": [
            (rng.title(), rng.listing(rng.person), rng.listing(rng.person))
            for _ in range(25)
        ],
        "title_episode": [
            (rng.title(), maybe(rng.title()), maybe(choice([1, 2])), maybe(1))
            for _ in range(50)
        ],
        "title_principals": [
            (
                rng.title(),
                maybe(choice([1, 2, 3]), 0.7),
                rng.person(),
                choice(CATEGORIES),
                choice(TEXTS),
            )
            for _ in range(260)
        ],
        "omdb_data": [
            (
                maybe(rng.title()),
                choice(TEXTS),
                choice([None, "p", "p" * 201]),
                choice(TEXTS),
            )
            for _ in range(50)
        ],
        "wi": [(rng.title(), choice(WORDS), choice("tpc")) for _ in range(260)],
    }
    return {
        "title_basics": [
            (
                f"t{i}",
                maybe("movie"),
                choice(TEXTS),
                maybe(choice([1999, 2020]), 0.6),
                maybe(i),
                choice(GENRE_LISTS),
            )
            for i in range(40)
        ],
        "title_ratings": [
            (
                f"t{i}",
                maybe(Decimal(choice(["1.0", "7.5", "9.9"]))),
                maybe(choice([0, 3, 100, 2_000_000_000])),
            )
            for i in rng.sample(range(44), 25)
        ],
        "name_basics": [
            (
                f"n{i}",
                choice(TEXTS),
                None,
                rng.listing(lambda: choice(["actor", "cook"])),
                rng.listing(rng.title),
            )
            for i in range(30)
        ],
        **{
            name: rng.with_copies(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
    }


def _generate_shop_tables(rng: _SkewedRandom) -> dict[str, list]:
    maybe, choice = rng.maybe, rng.choice
    part_names = [None, "small red", "Red gadget", "5%"]
    order_part_keys = [
        (choice([0, rng.randrange(18)]), maybe(rng.randrange(12))) for _ in range(60)
    ]
    line_items = [
        (*keys, maybe(2.0), maybe(9.5), maybe(0.25), maybe(rng.moment()))
        for keys in order_part_keys
    ]
    return {
        "part": [
            (i, choice(part_names), "B", maybe(choice("ab ")), 1, maybe(2.5))
            for i in range(10)
        ],
        "orders": [
            (i, maybe(rng.randrange(5)), maybe(choice("FFf")), 1.0, maybe(rng.moment()))
            for i in range(15)
        ],
        "lineitem": rng.with_copies(line_items),
        "customer": [(i, maybe(f"Customer {i}"), maybe(i)) for i in range(4)],
        "nation": [(0, "Atlantis"), (1, "Lemuria")],
    }
