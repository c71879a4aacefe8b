"""Test data quality checks on import lines and constraint audits on stored tables."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from peerlake.functions.csv_fields import extract_field_text, split_line
from peerlake.plans import quality
from peerlake.quality.constraints import audit_constraints
from peerlake.schema import TABLES
from tests.support.line_by_line import (
    Record,
    get_primary_keys,
    read_records,
    split_fields,
)
from tests.support.results import run_query
from tests.support.tables import assert_rows, make_df, read_folder, make_school


def malformed_lines(records, stored_keys):
    return [
        (r.line.line_id, r.table, r.reason, r.bad_column) for r in records if r.reason
    ]


def null_violations(records, stored_keys):
    return [(r.line.line_id, r.table, column) for r in records for column in r.missing]


def domain_violations(records, stored_keys):
    return [
        (r.line.line_id, r.table, *violation)
        for r in records
        for violation in r.outside_domain
    ]


def duplicate_keys(records, stored_keys):
    line_ids_by_key = defaultdict(list)
    for record in records:
        if record.row and record.row[0] is not None:
            line_ids_by_key[record.key].append(record.line.line_id)
    return [
        (key[0], str(key[1]), len(line_ids), key in stored_keys, min(line_ids))
        for key, line_ids in line_ids_by_key.items()
        if len(line_ids) > 1 or key in stored_keys
    ]


def orphan_references(records, stored_keys):
    delivered_keys = {
        (record.line.delivery_id, record.key) for record in records if record.row
    }
    return [
        (record.line.line_id, record.table, column, str(key[1]))
        for record in records
        for column, key in record.parents.items()
        if key not in stored_keys
        and (record.line.delivery_id, key) not in delivered_keys
    ]


@pytest.mark.parametrize("school", ["sample", "messy", "empty"])
@pytest.mark.parametrize(
    "model",
    [
        malformed_lines,
        null_violations,
        domain_violations,
        duplicate_keys,
        orphan_references,
    ],
)
def test_violations_match_reference_implementation(spark, folders, school, model):
    tables = read_folder(folders[school])
    expected = model(read_records(tables["import_lines"]), get_primary_keys(tables))
    assert expected or school == "empty"
    assert_rows(
        run_query(getattr(quality, model.__name__), spark, folders[school]), expected
    )


def test_split_line_matches_reference_parser_on_short_and_long_lines(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product('a",|', repeat=size)
    ]
    texts += [
        "a" * 50_000 + ',"b"',
        '"' + 'a""' * 20_000 + '"',
        '"a",' * 20_000 + '"',
        '"\n",\n',
    ]
    lines_df = make_df(spark, list(product(texts, ",|")), "text string, sep string")
    split_df = lines_df.withColumn("fields", split_line("text", "sep"))
    unquoted = F.array(
        *[extract_field_text("fields", position) for position in range(7)]
    )
    parsed_df = split_df.withColumn(
        "fields", F.slice(unquoted, 1, F.array_size("fields"))
    )
    for text, sep, fields in parsed_df.collect():
        assert fields == split_fields(text, sep), (text, sep)


def test_lines_are_parsed_once_and_codegen_stays_under_jit_limit(
    spark, folders, capsys
):
    jit_method_size_limit = 8_000
    quality.domain_violations(spark, folders["messy"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) == 1 and int(method_sizes[0]) < jit_method_size_limit
    quality.domain_violations(spark, folders["messy"]).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_each_constraint_violation_is_reported_once(spark):
    day, long_name = date(2024, 1, 1), "n" * 31
    school = make_school(
        spark,
        peers=[
            ("ann", day),
            ("ann", day),
            ("bob", None),
            (long_name, day),
            ("🦉" * 30, day),
        ],
        tasks=[("root", None, 1), ("child", "gone", 1)],
        checks=[(1, "ann", "root", day), (2, "Ann", "root", day)],
        p2p=[(1, 1, "bob", "start", 0), (2, 3, None, "Start", 0)],
        time_tracking=[(1, "ann", day, 0, None), (2, "ann", day, 0, 3)],
    )
    assert_rows(
        audit_constraints(school),
        [
            ("peers", "ann", "nickname", "duplicate_key"),
            ("peers", "bob", "birthday", "null_value"),
            ("peers", long_name, "nickname", "too_long"),
            ("tasks", "child", "parent_task", "orphan"),
            ("checks", "2", "peer", "orphan"),
            ("p2p", "1", "state", "bad_stage_state"),
            ("p2p", "2", "check_id", "orphan"),
            ("p2p", "2", "checking_peer", "null_value"),
            ("time_tracking", "2", "state", "bad_badge_state"),
        ],
    )


def test_unchecked_rows_are_audited_with_stored_rows(spark, folders):
    tables = read_folder(folders["sample"])
    for row in tables["unchecked_rows"]:
        if row.table_name in TABLES:
            if row.table_name == "time_tracking":
                row = row._replace(state=row.badge_state)
            values = [getattr(row, column) for column in TABLES[row.table_name].columns]
            tables[row.table_name].append(tuple(values))
    records = [Record(None, name, row) for name in TABLES for row in tables[name]]
    key_counts = Counter(record.key for record in records)
    violations = [
        (key, TABLES[key[0]].key, "duplicate_key")
        for key in key_counts
        if key_counts[key] > 1
    ]
    violations = [violation for violation in violations if violation[0][1] is not None]
    for record in records:
        values = dict(zip(TABLES[record.table].columns, record.row))
        errors = [
            (column, "null_value") for column in record.missing
        ] + record.outside_domain
        errors += [
            (column, "orphan")
            for column, key in record.parents.items()
            if key not in key_counts
        ]
        errors += [("time_s", "outside_day")] * (
            (values.get("time_s") or 0) not in range(86_400)
        )
        violations += [(record.key, *error) for error in errors]
    assert len({rule for *_, rule in violations}) == 7
    expected = [
        (name, None if key is None else str(key), *rest)
        for (name, key), *rest in violations
    ]
    assert_rows(
        run_query(quality.audit_unchecked_rows, spark, folders["sample"]), expected
    )
