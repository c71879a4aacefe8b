"""Generate a small random school dataset with frequent edge cases and invalid data.

All names and corrupted lines are synthetic. Keys have low cardinality, so ties, duplicates and
collisions are common. The data is also skewed: one hot peer, task, day and check each account for
about a third of the corresponding rows.
"""

from datetime import date, timedelta
from random import Random

from peerlake.schema import TABLES
from tests.support.tables import ROW_TYPES

MAX_INT = 2**31 - 1

PEERS = [
    "hub",
    "ann",
    "Ann",
    "ann ",
    "",
    "NULL",
    "#bo, jr",
    'cy "ace"',
    "di\\",
    "e;f|g\th",
    "line\nbreak",
    "cr\r\n",
    "кот",
    "～",
    "🦉" * 30,
]

TASKS = [
    ("K1_first", None, 100),
    ("K2_text_tools", "K1_first", 100),
    ("K3_number_mill", "K2_text_tools", 200),
    ("K5_tiny_heap", "K3_number_mill", 100),
    ("K10_capstone", "K5_tiny_heap", MAX_INT),
    ("KX1_shapes", "K1_first", 100),
    ("NET1_a", "K1_first", 100),
    ("net7_low\nline", "NET1_a", 100),
    ("B1_index", "K1_first", 90),
    ("WEB1_index_page", "B1_index", 100),
    ("B2_100%_done", "B1_index", 100),
    ("B3_", "lost parent", 100),
    ("t\\ex\\t\\_", "B3_", 50),
    ("_%", None, 120),
    ("exam\\", "exam\\", 0),
    ("OPS3_hollow_harbor", "OPS2_b", 100),
    ("OPS2_b", "OPS1_c", -5),
    ("OPS1_c", "OPS2_b", 100),
]

DAYS = [date(2024, 10, 18), date(2024, 10, 17), date(2024, 10, 19), date(2024, 2, 29)]
DAYS += [date(2024, 11, 30) + timedelta(days) for days in (0, 1, 2, 3, 30, 31, 32)]
TIMES = [0, 1, 32_399, 32_400, 40_000, 43_199, 43_200, 86_399]
STATES = ["Start"] * 4 + ["Success"] * 4 + ["Failure"]
AMOUNTS = [80, 100, 100, 100, 79, 101, 160, 0, -3, MAX_INT, -MAX_INT - 1]

_FIRST_CHECK_ID = 2**32


class _RandomGenerator(Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def rarely(self, rare_values, default, probability=0.04):
        return self.choice(rare_values) if self.random() < probability else default

    def peer(self):
        return self.rarely(["ghost"], self.skewed(PEERS[:-1]))

    def task(self):
        return self.rarely(["lost parent", "B9_unlisted"], self.skewed(TASKS)[0])

    def numbered(self, count, make_row, start=-20):
        return [
            (id_, *make_row())
            for id_ in self.sample(range(start, start + 3 * count), count)
        ]


def generate_messy_tables(seed):
    """Generate all ten tables and both feeds as lists of named tuples."""
    rng = _RandomGenerator(seed)
    checks = rng.numbered(
        400, lambda: (rng.peer(), rng.task(), rng.skewed(DAYS)), _FIRST_CHECK_ID
    )
    check_ids = [check[0] for check in checks]
    future_ids = range(max(check_ids) + 1, max(check_ids) + 60)

    def pick_check_id():
        return rng.rarely(future_ids, rng.skewed(check_ids))

    def make_event():
        return rng.rarely(["start"], rng.choice(STATES), 0.01), rng.choice(TIMES)

    def make_swipe():
        state = rng.choice([1, 1, 1, 2, 2, None])
        return rng.peer(), rng.choice(DAYS), rng.choice(TIMES), state

    tables = {
        "peers": [(name, rng.choice(DAYS).replace(year=2000)) for name in PEERS],
        "tasks": TASKS,
        "checks": checks,
        "p2p": rng.numbered(1200, lambda: (pick_check_id(), rng.peer(), *make_event())),
        "verter": rng.numbered(300, lambda: (pick_check_id(), *make_event())),
        "xp": rng.numbered(900, lambda: (pick_check_id(), rng.choice(AMOUNTS))),
        "transferred_points": rng.numbered(
            120,
            lambda: (
                rng.peer(),
                rng.peer(),
                rng.rarely(AMOUNTS, rng.randint(1, 3), 0.2),
            ),
        ),
        "friends": rng.numbered(25, lambda: (rng.peer(), rng.peer())),
        "recommendations": rng.numbered(70, lambda: (rng.peer(), rng.peer())),
        "time_tracking": rng.numbered(700, make_swipe),
        "requests": _generate_requests(rng, check_ids, future_ids),
        "import_lines": _generate_import_lines(rng, check_ids),
    }
    # Ensure one peer completes a whole block, which random data rarely produces.
    for id_, (title, _, _) in enumerate(TASKS[:5], -100):
        tables["checks"].append((id_, "ann ", title, rng.choice(DAYS)))
        tables["p2p"].append((id_, id_, "hub", "Success", 0))
    return {
        name: [ROW_TYPES[name](*row) for row in rows] for name, rows in tables.items()
    }


def _generate_requests(rng, check_ids, future_ids):
    def make_request():
        kind = rng.rarely(
            ["Review", ""], rng.choice(["review"] * 3 + ["grading"] * 3 + ["xp"])
        )
        day = date(2025, 1, rng.randint(1, 3))
        if kind == "xp":
            check_id = rng.rarely(
                [None, 7], rng.choice(rng.choice([check_ids, future_ids]))
            )
            amount = rng.rarely([None], rng.choice(AMOUNTS))
            return kind, day, None, None, None, None, None, check_id, amount
        peer, task = rng.skewed(
            [(peer, task[0]) for peer in PEERS[:5] for task in TASKS[:4]]
        )
        return (
            kind,
            day,
            rng.rarely([None, "ghost", "HUB"], peer),
            (
                rng.rarely([None, "ghost"], rng.skewed(PEERS[::5]))
                if kind == "review"
                else None
            ),
            rng.rarely([None, "lost parent"], task),
            rng.rarely([None, "start"], rng.choice(STATES)),
            rng.rarely([None, -1, 86_400], rng.choice(TIMES)),
            None,
            None,
        )

    requests = rng.numbered(900, make_request)
    return requests + [rng.skewed(requests) for _ in range(150)]


_MALFORMED_FIELDS = [
    "",
    '""',
    '"open',
    'in"side',
    '"a"b',
    " 1",
    "+1",
    "1.0",
    "3",
    "-0",
    "٣",
    "2147483648",
    "9223372036854775808",
    "2023-02-29",
    "2024-2-09",
    "0000-01-01",
    "24:00:00",
    "7:00:00",
    "success",
    "nobody",
    "x" * 31,
    "x" * 51,
]


def _generate_delivery_rows(rng, batch_id, parent_batch_id, check_ids):
    """Generate individually valid rows with keys derived from `batch_id`.

    Some rows reference keys from batch `parent_batch_id`, or from the base tables if it is 0.
    """
    base_id = 10_000 * batch_id
    peer = f'new, "peer" {batch_id};'
    task = f"N{batch_id}_a|b"
    parent_peer = (
        f'new, "peer" {parent_batch_id};' if parent_batch_id else rng.choice(PEERS[:10])
    )
    parent_check_id = (
        10_000 * parent_batch_id if parent_batch_id else rng.choice(check_ids)
    )
    day, noon = "2024-02-29", "12:00:59"
    return {
        "peers": [(peer, day), (f" {batch_id}" + "🦉" * 27, "1999-12-31")],
        "tasks": [
            (f"{task}3", f"{task}2", 100),
            (f"{task}2", task, 100),
            (task, rng.choice([None, "K1_first", f"{task}3"]), 100),
        ],
        "checks": [
            (base_id, peer, f"{task}3", day),
            (base_id + 1, parent_peer, "K1_first", day),
        ],
        "p2p": [
            (base_id, base_id, "hub", "Start", noon),
            (base_id + 1, base_id, "hub", rng.choice(STATES), noon),
            (base_id + 2, parent_check_id, "hub", rng.choice(STATES), noon),
        ],
        "verter": [(base_id, base_id + 1, rng.choice(STATES), "00:00:00")],
        "xp": [
            (base_id, base_id, rng.choice(AMOUNTS)),
            (f"00{base_id + 1}", parent_check_id, 10),
        ],
        "transferred_points": [(base_id, "hub", peer, -1)],
        "friends": [(base_id, parent_peer, peer)],
        "recommendations": [],
        "time_tracking": [
            (base_id, "ann ", day, noon, 1),
            (base_id + 1, "ann ", day, noon, None),
        ],
    }


def _encode(rng, value, sep):
    if value is None:
        return ""
    text = str(value)
    if text == "" or sep in text or '"' in text or rng.random() < 0.3:
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_import_lines(rng, check_ids):
    lines = []
    for delivery_id in range(100, 136):
        sep = rng.choice(",;|\t")
        error_rate = rng.choice([0, 0, 0, 0, 0.01, 0.25])
        rows = _generate_delivery_rows(
            rng, rng.randint(1, 14), rng.choice([0, 0, 1, 2, 3]), check_ids
        )
        for table in [*TABLES, "notes"]:
            if rng.random() < 0.01:
                continue
            file_lines = ['any "header']
            for row in rows.get(table, [("other file",)]):
                fields = [
                    rng.rarely(_MALFORMED_FIELDS, _encode(rng, v, sep), error_rate)
                    for v in row
                ]
                text = sep.join(fields)
                file_lines += rng.rarely(
                    [[text, text], [""], [text + sep]], [text], error_rate
                )
            lines += [
                (delivery_id, f"{table}.csv", sep, *line)
                for line in enumerate(file_lines, 1)
            ]
    lines_with_ids = [(7 * line_id, *line) for line_id, line in enumerate(lines)]
    return rng.sample(lines_with_ids, len(lines_with_ids))
