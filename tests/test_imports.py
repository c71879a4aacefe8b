"""Test the imports against a reference implementation that loads one line at a time."""

from datetime import date
from random import Random
from unittest.mock import Mock

import pytest

from peerlake import Store
from peerlake.imports import settlement, uploads
from peerlake.imports.channels import Channel
from peerlake.imports.deliveries import (
    IMPORT_FAULTS,
    IMPORT_LOG,
    import_deliveries,
    import_table_files,
)
from peerlake.imports.folders import import_file, import_folder, salvage_folder
from peerlake.imports.quarantine import QUARANTINE
from peerlake.imports.records import parse_and_validate_lines, fault_column
from peerlake.imports.write_rules import (
    REJECTED_AWARDS,
    AwardRejectedError,
    load_strictly,
    load_with_write_rules,
)
from peerlake.plans import transfers
from peerlake.schema import TABLES
from peerlake.sources import long_records
from peerlake.sources.csv_lines import join_quoted_lines, read_lines
from tests.support import line_by_line
from tests.support.line_by_line import (
    validate_deliveries,
    get_loaded_records,
    append_records,
)
from tests.support.messy import generate_messy_tables
from tests.support.one_by_one import ReferenceProcessor
from tests.support.results import run_query
from tests.support.tables import (
    ROW_TYPES,
    assert_rows,
    assert_school,
    make_df,
    read_folder,
    settings,
    make_store,
)

DAY = date(2024, 1, 1)


def expected_log_rows(validated):
    return [
        (delivery_id, name, status, line_count, line_count * (status == "loaded"))
        for delivery_id, status, records in validated
        for name in TABLES
        for line_count in [sum(record.table == name for record in records)]
    ]


def write_delivery(folder, **files):
    folder.mkdir()
    for name in TABLES:
        (folder / f"{name}.csv").write_text(
            "header\n" + files.get(name, ""), newline=""
        )
    return str(folder)


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_deliveries_load_atomically(spark, folders, tmp_path, school):
    tables = read_folder(folders[school])
    validated = validate_deliveries(tables)
    assert school == "empty" or len({status for _, status, _ in validated}) == 5
    log = run_query(transfers.import_deliveries, spark, folders[school], store=tmp_path)
    assert_rows(log, expected_log_rows(validated))
    expected = append_records(tables, get_loaded_records(validated))
    assert_school(Store(spark, tmp_path).snapshot().school, expected)


def test_incremental_import_does_not_duplicate_rows(spark, tmp_path):
    tables = generate_messy_tables(seed=3)
    store = make_store(spark, tmp_path, **tables)
    lines = make_df(spark, tables["import_lines"], "import_lines")
    import_deliveries(store, lines.where("delivery_id < 115"))
    imported = import_deliveries(store, lines)
    validated = validate_deliveries(tables)
    assert_rows(Channel().own(imported.table(IMPORT_LOG)), expected_log_rows(validated))
    assert_school(
        imported.school, append_records(tables, get_loaded_records(validated))
    )


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_badge_files_load_atomically(spark, folders, school):
    loaded = get_loaded_records(
        validate_deliveries(read_folder(folders[school]), ["time_tracking"])
    )
    expected = [
        (record.row.id, record.line.delivery_id, *record.row[1:]) for record in loaded
    ]
    assert expected or school == "empty"
    assert_rows(
        run_query(transfers.import_badge_files, spark, folders[school]), expected
    )


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_every_line_is_loaded_or_quarantined(spark, folders, tmp_path, school):
    tables = read_folder(folders[school])
    validated = line_by_line.validate_lines(tables)
    assert school == "empty" or len({outcome for _, outcome in validated}) == 6
    assert_rows(
        run_query(
            transfers.import_with_quarantine, spark, folders[school], store=tmp_path
        ),
        [(record.line.line_id, record.table, outcome) for record, outcome in validated],
    )
    imported = Store(spark, tmp_path).snapshot()
    loaded = [record for record, outcome in validated if outcome == "loaded"]
    assert_school(imported.school, append_records(tables, loaded))
    assert_rows(
        imported.table(QUARANTINE).select("line_id", "line_text", "reason"),
        [
            (r.line.line_id, r.line.line_text, reason)
            for r, reason in validated
            if reason != "loaded"
        ],
    )


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_write_rules_transfer_points_and_validate_awards(
    spark, folders, tmp_path, school
):
    tables = read_folder(folders[school])
    summary, starts, rejections = [], [], []
    for delivery_id, status, records in validate_deliveries(tables):
        records = records if status == "loaded" else []
        reference = ReferenceProcessor(append_records(tables, records))
        invalid = [
            r
            for r in records
            if r.table == "xp" and reference.award_refusal(*r.row[1:])
        ]
        new_starts = [
            r.row for r in records if r.table == "p2p" and r.row.state == "Start"
        ]
        tables = append_records(
            tables, [record for record in records if record not in invalid]
        )
        summary.append(
            (
                delivery_id,
                status,
                len(records) - len(invalid),
                len(new_starts),
                len(invalid),
            )
        )
        rejections += [(r.row.id, reference.award_refusal(*r.row[1:])) for r in invalid]
        starts += new_starts
    reference = ReferenceProcessor(tables)
    for start in starts:
        reference.pay(start.checking_peer, reference.checks[start.check_id].peer)

    assert (starts or school == "empty") and (rejections or school != "messy")
    result = run_query(
        transfers.import_with_write_rules, spark, folders[school], store=tmp_path
    )
    assert_rows(result, summary)
    imported = Store(spark, tmp_path).snapshot()
    assert_school(imported.school, reference.tables)
    assert_rows(imported.table(REJECTED_AWARDS).select("id", "reason"), rejections)


def test_load_apply_report_matches_reference_and_is_idempotent(
    spark, folders, tmp_path
):
    tables = read_folder(folders["messy"])
    reference = ReferenceProcessor(
        append_records(tables, get_loaded_records(validate_deliveries(tables)))
    )
    reference.take_all(tables["requests"])
    expected_tables = reference.tables

    def is_successful(check_id):
        review_states, grading_states = (
            {
                event.state
                for event in expected_tables[name]
                if event.check_id == check_id
            }
            for name in ("p2p", "verter")
        )
        return "Success" in review_states and (
            not grading_states or "Success" in grading_states
        )

    def compute_totals(peer):
        check_ids = {
            check.id for check in expected_tables["checks"] if check.peer == peer
        }
        xp = sum(
            award.xp_amount
            for award in expected_tables["xp"]
            if award.check_id in check_ids
        )
        points = sum(
            row.points_amount
            * ((row.checking_peer == peer) - (row.checked_peer == peer))
            for row in expected_tables["transferred_points"]
        )
        return peer, len(check_ids), sum(map(is_successful, check_ids)), xp, points

    for _ in range(2):
        report = run_query(
            transfers.load_apply_report, spark, folders["messy"], store=tmp_path
        )
        assert_rows(
            report, [compute_totals(peer.nickname) for peer in expected_tables["peers"]]
        )
    assert_school(Store(spark, tmp_path).snapshot().school, expected_tables)


def test_rejected_folder_loads_no_rows_and_can_be_salvaged(spark, tmp_path):
    store = Store.create(spark, tmp_path / "store")
    valid_dir = write_delivery(
        tmp_path / "good", peers='"a;b";2000-02-29\r\n"";2001-01-01'
    )
    invalid_dir = write_delivery(
        tmp_path / "bad", peers="cy;2000-01-01\n", friends='1;cy;""\n2;cy;nobody\n'
    )
    assert import_folder(store, valid_dir + "/", ";").first().status == "loaded"
    rejected = import_folder(store, invalid_dir, ";").first()
    assert rejected.status == "orphan"
    assert rejected.first_fault == "friends.csv line 3: orphan in peer2"
    assert_rows(store.table("peers").select("nickname"), [("a;b",), ("",)])

    salvage_folder(store, invalid_dir, ";")
    assert_rows(store.snapshot().school.friends, [(1, "cy", "")])
    quarantined = store.table(QUARANTINE).select(
        "delivery_id", "table_name", "line_no", "reason"
    )
    assert_rows(quarantined, [(3, "friends", 3, "orphan")])


def test_imports_a_single_file_into_a_table(spark, tmp_path):
    store = make_store(spark, tmp_path, peers=[("ann", date(2000, 1, 1))])
    (tmp_path / "swipes.txt").write_text("a|b|c|d|e\n7|ann|2024-01-02|08:00:01|\n")
    log = import_file(store, "time_tracking", str(tmp_path / "swipes.txt"), "|")
    assert_rows(log, [(1, "time_tracking", "loaded", 1, 1, None)])
    assert_rows(
        store.snapshot().school.time_tracking,
        [(7, "ann", date(2024, 1, 2), 28_801, None)],
    )


def test_cr_only_file_is_rejected_instead_of_read_as_a_header(spark, tmp_path):
    (tmp_path / "peers.csv").write_bytes(b"header\rann,2000-01-01\r")
    with pytest.raises(ValueError, match="neither LF nor CRLF"):
        import_file(
            Store.create(spark, tmp_path / "store"), "peers", tmp_path / "peers.csv"
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    paths = {name: str(tmp_path / f"{name}.csv") for name in ("peers", "xp")}
    for name in paths:
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name} {n}\n" for n in range(1, 301))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, paths, ",", delivery_id=9)
    expected = [
        (300 * file_index + n, 9, f"{name}.csv", n, f"{name} {n}", ",", 1, None, False)
        for file_index, name in enumerate(paths)
        for n in range(1, 301)
    ]
    assert_rows(lines, expected)


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
def test_rejections_report_file_and_line(spark, folders, school):
    expected = line_by_line.explain_deliveries(read_folder(folders[school]))
    assert_rows(
        run_query(transfers.explain_refused_deliveries, spark, folders[school]),
        expected,
    )


def assert_task_imports_match_reference(spark, tmp_path, deliveries):
    """Assert that statuses match the reference. Each delivery is a list of (title, parent)."""
    lines = [
        ROW_TYPES["import_lines"](
            100 * delivery_id + line_no, delivery_id, "tasks.csv", ",", line_no, text
        )
        for delivery_id, tasks in enumerate(deliveries)
        for line_no, text in enumerate(
            ["header", *(f"{t},{p},1" for t, p in tasks)], start=1
        )
    ]
    validated = validate_deliveries(
        dict.fromkeys(TABLES, ()) | {"import_lines": lines}, ["tasks"]
    )
    store = Store.create(spark, tmp_path)
    imported = import_table_files(store, make_df(spark, lines, "import_lines"), "tasks")
    statuses = imported.table(IMPORT_LOG).select("delivery_id", "status")
    assert_rows(
        statuses, [(delivery_id, status) for delivery_id, status, _ in validated]
    )


@pytest.fixture
def passes(monkeypatch):
    """Count iterative passes, disabling sequential resolution to simulate a very large feed."""
    monkeypatch.setattr(settlement, "IN_ORDER_USES", 0)
    monkeypatch.setattr(settlement, "_next_links", Mock(wraps=settlement._next_links))
    return settlement._next_links


def test_long_dependency_chains_converge_in_few_passes(spark, tmp_path, passes):
    rejected = [[(f"a{n + 1}", f"a{n}")] for n in range(200)]
    corrected = [
        [("b0", "gone")],
        [("b0", "")],
        *([(f"b{n + 1}", f"b{n}")] for n in range(200)),
    ]
    conflicting = [[(f"c{n}", ""), (f"c{n + 1}", "")] for n in range(200)]
    assert_task_imports_match_reference(
        spark, tmp_path, rejected + corrected + conflicting
    )
    assert passes.call_count == 2


def make_chained_deliveries(prefix, first_parent=""):
    """Build a chain of 200 deliveries, each referencing rows from the previous two."""
    initial = [[(f"{prefix}0", first_parent)], [(f"{prefix}1", f"{prefix}0")]]
    return initial + [
        [(f"{prefix}{n}", f"{prefix}{n - 1}"), (f"{prefix}{n}'", f"{prefix}{n - 2}")]
        for n in range(2, 200)
    ]


def interleave_rejected_chain(deliveries):
    """Follow each delivery with one that references it and extends a chain with a missing root."""
    chain = [
        [(f"r{n + 1}", f"r{n}"), (f"r{n}'", rows[0][0])]
        for n, rows in enumerate(deliveries)
    ]
    return [delivery for pair in zip(deliveries, chain) for delivery in pair]


@pytest.mark.parametrize(
    "deliveries, most_passes",
    [
        (make_chained_deliveries("a"), 1),
        (make_chained_deliveries("a") + make_chained_deliveries("b", "gone"), 2),
        ([[("a0", "gone")]] * 2 + make_chained_deliveries("a") * 2, 4),
        (interleave_rejected_chain(make_chained_deliveries("a")), 3),
    ],
    ids=["sound", "refused", "mended and sent again", "interleaved"],
)
def test_deliveries_with_two_parents_converge_in_few_passes(
    spark, tmp_path, passes, deliveries, most_passes
):
    assert_task_imports_match_reference(spark, tmp_path, deliveries)
    assert passes.call_count <= most_passes


@pytest.mark.parametrize(
    "in_order, most_passes", [(settlement.IN_ORDER_USES, 0), (401, 3)]
)
def test_rolling_exports_converge_in_few_passes(
    spark, tmp_path, monkeypatch, passes, in_order, most_passes
):
    monkeypatch.setattr(settlement, "IN_ORDER_USES", in_order)
    four_day_exports = [[(f"day{n + day}", "") for day in range(4)] for n in range(200)]
    assert_task_imports_match_reference(spark, tmp_path, four_day_exports)
    assert passes.call_count <= most_passes


@pytest.mark.parametrize("in_order", [0, 333, settlement.IN_ORDER_USES])
def test_interdependent_deliveries_match_reference(
    spark, tmp_path, monkeypatch, in_order
):
    monkeypatch.setattr(settlement, "IN_ORDER_USES", in_order)
    rng = Random(1)

    def generate_task(group_id):
        parent = f"t{group_id}.{rng.randrange(6)}" if rng.random() < 0.6 else ""
        return f"t{group_id}.{rng.randrange(6)}", parent

    deliveries = [
        [generate_task(n % 60) for _ in range(rng.randint(1, 2))] for n in range(600)
    ]
    assert_task_imports_match_reference(spark, tmp_path, deliveries)


def test_single_file_import_applies_write_rules(spark, tmp_path):
    tables = {"peers": [("ann", DAY), ("bob", DAY)], "tasks": [("a", None, 9)]}
    store = make_store(spark, tmp_path, **tables, checks=[(1, "ann", "a", DAY)])
    files = {
        "p2p": "1,1,bob,Start,10:00:00\n2,1,bob,Success,10:30:00",
        "xp": "1,1,9\n2,1,10",
    }
    for table, records in files.items():
        (tmp_path / table).write_text(f"header\n{records}")
        import_file(store, table, tmp_path / table, load=load_with_write_rules)
    school = store.snapshot().school
    assert_rows(school.transferred_points, [(1, "bob", "ann", 1)])
    assert_rows(school.xp, [(1, 1, 9)])
    assert_rows(
        store.table(REJECTED_AWARDS).select("id", "reason"), [(2, "xp_over_cap")]
    )

    (tmp_path / "more").write_text("header\n3,1,9\n4,1,10")
    with pytest.raises(AwardRejectedError, match="xp 4 of delivery 3: xp_over_cap"):
        import_file(store, "xp", tmp_path / "more", load=load_strictly)
    assert_rows(store.snapshot().school.xp, [(1, 1, 9)])


@pytest.mark.parametrize("school", ["sample", "empty"])
def test_uploads_parse_multiline_records(spark, folders, tmp_path, school):
    lines = read_folder(folders[school])["upload_lines"]
    records = line_by_line.read_records(line_by_line.join_lines(lines))
    expected = [
        (
            r.line.line_id,
            r.table,
            r.line.line_text.count("\n") + 1,
            r.reason or "ok",
            text,
        )
        for r in records
        for text in [r.row and line_by_line.format_csv_record(r.table, r.row, ";")]
    ]
    assert school == "empty" or any(
        count > 1 and text for _, _, count, _, text in expected
    )
    result = run_query(
        transfers.import_multiline_records, spark, folders[school], store=tmp_path
    )
    assert_rows(result, expected)
    staged = Store(spark, tmp_path).snapshot()
    peers = staged.table(uploads.staging_table_name("peers")).select(
        "nickname", "birthday"
    )
    assert_rows(peers, [r.row for r in records if r.row and r.table == "peers"])
    malformed = staged.table(uploads.MALFORMED_RECORDS).select("line_text", "reason")
    assert_rows(malformed, [(r.line.line_text, r.reason) for r in records if r.reason])


def test_records_span_partitions_and_unclosed_quote_lines_stay_separate(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(long_records, "GATHERED_BYTES", 20)
    texts = ['odd "header', '"a', *["b"] * 40, 'c"', "d", '"never closed', *["e"] * 40]
    lines = make_df(
        spark, [(n, 1, "f", ",", n, t) for n, t in enumerate(texts, 1)], "upload_lines"
    )
    assert_rows(
        join_quoted_lines(lines).select("line_no", "line_count", "line_text"),
        [
            (1, 1, texts[0]),
            (2, 42, "\n".join(texts[1:43])),
            (44, 1, "d"),
            (45, 41, texts[44]),
        ]
        + [(line_no, 0, "e") for line_no in range(46, 86)],
    )


# Synthetic test data: an unclosed quote followed by lines that look well-formed.
UNCLOSED_QUOTE_LINES = [
    "ann,2000-01-01",
    '"never closed',
    "bob,2000-01-01",
    "",
    '"cy",2000-01-01',
]


def test_uploads_preserve_every_line_of_an_oversized_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(long_records, "GATHERED_BYTES", 20)
    rows = [
        (90 - n, 1, "peers.csv", ",", n, t)
        for n, t in enumerate(["header", *UNCLOSED_QUOTE_LINES], 1)
    ]
    staged = uploads.stage_uploads(
        make_store(spark, tmp_path), make_df(spark, rows, "upload_lines")
    )
    assert_rows(
        staged.table(uploads.MALFORMED_RECORDS).select(
            "line_id", "line_no", "line_text", "reason"
        ),
        [
            (87, n, text, "bad_quoting")
            for n, text in enumerate(UNCLOSED_QUOTE_LINES[1:], 3)
        ],
    )
    log = staged.table(uploads.RECORD_LOG).select("line_id", "line_count", "outcome")
    assert_rows(log, [(88, 1, "ok"), (87, 4, "bad_quoting")])
    assert_rows(
        staged.table(uploads.staging_table_name("peers")).select("nickname"), [("ann",)]
    )


def test_quarantine_preserves_every_line_of_an_oversized_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(long_records, "GATHERED_BYTES", 20)
    store = make_store(spark, tmp_path)
    log = salvage_folder(
        store,
        write_delivery(tmp_path / "delivery", peers="\r\n".join(UNCLOSED_QUOTE_LINES)),
    )
    assert_rows(log.select("outcome"), [("loaded",), ("malformed",)])
    quarantined = store.table(QUARANTINE).orderBy("line_no").collect()
    assert "\n".join(row.line_text for row in quarantined) == "\r\n".join(
        UNCLOSED_QUOTE_LINES[1:]
    )
    assert {row.line_id for row in quarantined} == {
        log.where("outcome = 'malformed'").first().line_id
    }
    assert_rows(store.table("peers").select("nickname"), [("ann",)])


def test_import_faults_store_oversized_records_as_one_row_per_line(spark, tmp_path):
    # Synthetic test data: stray quotes that produce a 2 MB nickname, plus an unclosed quote.
    peers = [
        '"ann,2000-01-01',
        *(f"peer{n},2000-01-01" for n in range(100_000)),
        'zed",2000-01-01',
    ]
    tasks = ['"never closed', *["x" * 1000] * 2000]
    folder = write_delivery(
        tmp_path / "delivery", peers="\n".join(peers) + "\r\n", tasks="\n".join(tasks)
    )
    store = make_store(spark, tmp_path)
    log = import_folder(store, folder).where("lines_read > 0")
    first_fault = "peers.csv line 2: bad_domain in nickname"
    assert_rows(
        log, [(1, name, "bad_line", 1, 0, first_fault) for name in ("peers", "tasks")]
    )
    assert_rows(
        store.table(IMPORT_FAULTS).select("line_no", "line_text", "reason", "is_first"),
        [(n, text, "bad_domain", n == 2) for n, text in enumerate(peers, 2)]
        + [(n, text, "malformed", False) for n, text in enumerate(tasks, 2)],
    )


def generate_multiline_files():
    """Generate task CSV lines with multiline quoted fields of varying length, some malformed."""
    rng = Random(0)

    def make_field():
        parts = rng.choices(
            ["", "a,b", 'c""', "d" * 20, "e" * 60], k=rng.choice([2, 3, 9])
        )
        quoted = '"' + "\n".join(parts) + '"'
        return rng.choice([quoted] * 8 + ["bare", "", quoted + "x", "x" + quoted])

    def make_record():
        last_field = rng.choice(["1"] * 6 + ["", "z", make_field()])
        return ",".join(
            [
                *(make_field() for _ in range(rng.choice([1, 2, 2, 2, 2, 4, 6]))),
                last_field,
            ]
        )

    texts = "\n".join(
        ["header", *(make_record() for _ in range(400)), '"open' + "\nf" * 80]
    ).split("\n")
    return [
        ROW_TYPES["upload_lines"](n, 1, "tasks.csv", ",", n, t)
        for n, t in enumerate(texts, 1)
    ]


def test_abridged_records_validate_the_same_as_full_records(spark, monkeypatch):
    monkeypatch.setattr(long_records, "GATHERED_BYTES", 0)
    lines = generate_multiline_files()
    expected = [
        (r.line.line_id, r.reason, r.bad_column, r.fault, column)
        for r in line_by_line.read_records(line_by_line.join_lines(lines))
        for column in [*r.missing, *dict(r.outside_domain), None][:1]
    ]
    records = parse_and_validate_lines(
        join_quoted_lines(make_df(spark, lines, "upload_lines"))
    )
    validation_results = records.select(
        "line_id", "reason", "bad_column", "fault", fault_column()
    )
    assert_rows(validation_results, expected)
    abridged = records.where("abridged IS NOT NULL").selectExpr(
        "coalesce(reason, fault)"
    )
    error_codes = ["bad_quoting", "field_count", "bad_type", "null_value", "bad_domain"]
    assert_rows(abridged.distinct(), zip(error_codes))


def test_uploads_reassemble_only_well_formed_long_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(long_records, "GATHERED_BYTES", 0)
    lines = generate_multiline_files()
    records = line_by_line.read_records(line_by_line.join_lines(lines))
    staged = uploads.stage_uploads(
        make_store(spark, tmp_path), make_df(spark, lines, "upload_lines")
    )
    tasks = staged.table(uploads.staging_table_name("tasks")).select(
        TABLES["tasks"].columns
    )
    assert_rows(tasks, [record.row for record in records if record.row])
    fragments = staged.table(uploads.MALFORMED_RECORDS).orderBy("line_no").collect()
    malformed = [record.line.line_text for record in records if record.reason]
    assert "\n".join(fragment.line_text for fragment in fragments) == "\n".join(
        malformed
    )
    assert (
        len(fragments)
        > len(malformed)
        == len({fragment.line_id for fragment in fragments})
    )
