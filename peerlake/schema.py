"""Schema definitions for the ten stored tables and the raw feeds.

Readers, writers and validators are all derived from these definitions.
"""

from dataclasses import dataclass

# Review and grading states. Success and Failure are the verdicts.
START = "Start"
SUCCESS = "Success"
FAILURE = "Failure"

# Badge swipe states.
ENTRY = 1
EXIT = 2

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Domain:
    """A constraint on a column's values, with the rule name used to report violations."""

    rule: str
    max_length: int | None = None
    choices: tuple[str, ...] | None = None


NICKNAME = Domain("too_long", max_length=30)
TITLE = Domain("too_long", max_length=50)
STAGE_STATE = Domain("bad_stage_state", choices=(START, SUCCESS, FAILURE))
BADGE_STATE = Domain("bad_badge_state", choices=(str(ENTRY), str(EXIT)))


@dataclass(frozen=True)
class Field:
    """A column of a stored table.

    `kind` is string, int, bigint, date or time. A time is stored as whole seconds since midnight
    and written to CSV as HH:mm:ss. `parent` is the table that a foreign key references.
    """

    name: str
    kind: str
    required: bool = True
    parent: str | None = None
    domain: Domain | None = None

    @property
    def sql_type(self) -> str:
        return "int" if self.kind == "time" else self.kind


@dataclass(frozen=True)
class Table:
    """The schema of a stored table. Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


def _make_peer_field(name: str) -> Field:
    return Field(name, "string", parent="peers", domain=NICKNAME)


_ID = Field("id", "bigint")
_CHECK = Field("check_id", "bigint", parent="checks")
_STATE = Field("state", "string", domain=STAGE_STATE)
_TIME = Field("time_s", "time")

_FIELDS = {
    "peers": (Field("nickname", "string", domain=NICKNAME), Field("birthday", "date")),
    "tasks": (
        Field("title", "string", domain=TITLE),
        Field("parent_task", "string", required=False, parent="tasks", domain=TITLE),
        Field("max_xp", "int"),
    ),
    "checks": (
        _ID,
        _make_peer_field("peer"),
        Field("task", "string", parent="tasks", domain=TITLE),
        Field("check_date", "date"),
    ),
    "p2p": (_ID, _CHECK, _make_peer_field("checking_peer"), _STATE, _TIME),
    "verter": (_ID, _CHECK, _STATE, _TIME),
    "xp": (_ID, _CHECK, Field("xp_amount", "int")),
    "transferred_points": (
        _ID,
        _make_peer_field("checking_peer"),
        _make_peer_field("checked_peer"),
        Field("points_amount", "int"),
    ),
    "friends": (_ID, _make_peer_field("peer1"), _make_peer_field("peer2")),
    "recommendations": (
        _ID,
        _make_peer_field("peer"),
        _make_peer_field("recommended_peer"),
    ),
    "time_tracking": (
        _ID,
        _make_peer_field("peer"),
        Field("visit_date", "date"),
        _TIME,
        Field("state", "int", required=False, domain=BADGE_STATE),
    ),
}

TABLES = {name: Table(name, fields) for name, fields in _FIELDS.items()}

# Tables whose primary key is an id that increases in arrival order.
NUMBERED_TABLES = [name for name, table in TABLES.items() if table.key == "id"]

# Tables referenced by foreign keys. Each depends only on itself and those listed before it.
PARENT_TABLES = ["peers", "tasks", "checks"]

# The logical load order of a delivery's files.
LOAD_ORDER = [
    *PARENT_TABLES,
    *(
        "p2p",
        "verter",
        "transferred_points",
        "friends",
        "recommendations",
        "xp",
        "time_tracking",
    ),
]

_LINES_DDL = (
    "line_id bigint, delivery_id bigint, file_name string, sep string, line_no bigint, "
    "line_text string"
)

FEEDS = {
    "requests": (
        "seq bigint, kind string, request_date date, peer string, checking_peer string, "
        "task string, state string, time_s int, check_id bigint, xp_amount int"
    ),
    # Lines of delivered files, one record per line.
    "import_lines": _LINES_DDL,
    # Lines of uploaded files, where quoted fields may span multiple lines.
    "upload_lines": _LINES_DDL,
    # Unvalidated rows written by an external tool, for any of the tables.
    "unchecked_rows": (
        "row_id bigint, table_name string, nickname string, birthday date, title string, "
        "parent_task string, max_xp int, id bigint, peer string, task string, check_date date, "
        "check_id bigint, checking_peer string, state string, time_s int, checked_peer string, "
        "points_amount int, peer1 string, peer2 string, recommended_peer string, xp_amount int, "
        "visit_date date, badge_state int"
    ),
}


def get_ddl(name: str) -> str:
    """Return the DDL schema string of a stored table or a feed."""
    return FEEDS[name] if name in FEEDS else TABLES[name].ddl
