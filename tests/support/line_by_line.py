"""Pure-Python reference implementation of the import rules, applied one line at a time."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, time

from peerlake.schema import LOAD_ORDER, TABLES
from tests.support.tables import ROW_TYPES


@dataclass
class Record:
    line: tuple
    table: str
    row: tuple | None = None
    reason: str | None = None
    bad_column: str | None = None

    def _cells(self):
        return zip(TABLES[self.table].fields, self.row or ())

    @property
    def key(self):
        return self.table, self.row[0]

    @property
    def missing(self):
        return [
            field.name
            for field, value in self._cells()
            if field.required and value is None
        ]

    @property
    def outside_domain(self):
        return [
            (field.name, field.domain.rule)
            for field, value in self._cells()
            if field.domain
            and value is not None
            and not _is_in_domain(field.domain, value)
        ]

    @property
    def parents(self):
        """Map each non-null foreign key column to the (table, key) it references."""
        return {
            f.name: (f.parent, v)
            for f, v in self._cells()
            if f.parent and v is not None
        }

    @property
    def fault(self):
        violations = {"malformed": self.reason, "null_value": self.missing}
        violations["bad_domain"] = self.outside_domain
        return next((name for name, details in violations.items() if details), None)


def _is_in_domain(domain, value):
    return (
        str(value) in domain.choices
        if domain.choices
        else len(value) <= domain.max_length
    )


def split_fields(text, sep):
    """Split a CSV line into fields, or return None if its quoting is invalid."""
    fields, field, state = [], "", "start"
    for char in text + sep:
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == sep:
            fields.append(None if state == "start" else field)
            state, field = "start", ""
        elif char == '"' and state != "bare":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char == '"' or state == "closed":
            return None
        else:
            state, field = "bare", field + char
    return fields if state == "start" else None


def _convert(kind, text):
    if text is None or kind == "string":
        return text
    if kind in ("date", "time"):
        value = {"date": date, "time": time}[kind].fromisoformat(text)
        if value.isoformat()[: 10 if kind == "date" else 8] != text:
            raise ValueError(text)
        return (
            value
            if kind == "date"
            else (value.hour * 60 + value.minute) * 60 + value.second
        )
    limit = 2**31 if kind == "int" else 2**63
    if not (
        text.isascii()
        and text.removeprefix("-").isdigit()
        and -limit <= int(text) < limit
    ):
        raise ValueError(text)
    return int(text)


def _parse_record(line, table):
    fields = TABLES[table].fields
    raw_values = split_fields(line.line_text, line.sep)
    if raw_values is None or len(raw_values) != len(fields):
        return Record(
            line, table, reason="bad_quoting" if raw_values is None else "field_count"
        )
    values = []
    for field, text in zip(fields, raw_values):
        try:
            values.append(_convert(field.kind, text))
        except ValueError:
            return Record(line, table, reason="bad_type", bad_column=field.name)
    return Record(line, table, ROW_TYPES[table](*values))


def read_records(lines, table_names=tuple(TABLES)):
    """Parse the data lines of the given tables into records, in line order."""
    table_by_file = {f"{name}.csv": name for name in table_names}
    return [
        _parse_record(line, table_by_file[line.file_name])
        for line in sorted(lines)
        if line.file_name in table_by_file and line.line_no > 1
    ]


def get_primary_keys(tables):
    return {(name, row[0]) for name in TABLES for row in tables[name]}


def append_records(tables, records):
    updated_tables = {name: list(rows) for name, rows in tables.items()}
    for record in records:
        updated_tables[record.table].append(record.row)
    return updated_tables


def validate_deliveries(tables, table_names=tuple(TABLES)):
    """Return (delivery_id, status, records) for each delivery, simulating sequential loads."""
    deliveries = defaultdict(list)
    for line in tables["import_lines"]:
        deliveries[line.delivery_id].append(line)
    existing, results = get_primary_keys(tables), []
    for delivery_id, lines in sorted(deliveries.items()):
        records = read_records(lines, table_names)
        keys = {record.key for record in records if record.row}
        parents = {parent for record in records for parent in record.parents.values()}
        if {f"{name}.csv" for name in table_names} - {line.file_name for line in lines}:
            status = "missing_file"
        elif any(record.fault for record in records):
            status = "bad_line"
        elif len(keys - existing) < len(records):
            status = "duplicate_key"
        elif parents - existing - keys:
            status = "orphan"
        else:
            status = "loaded"
            existing |= keys
        results.append((delivery_id, status, records))
    return results


def explain_deliveries(tables):
    """Yield every error that causes a delivery to be rejected.

    Each error is (delivery_id, file_name, line_no, reason, column_name, is_first).
    """
    existing = get_primary_keys(tables)
    for delivery_id, status, records in validate_deliveries(tables):
        file_names = {
            r.file_name for r in tables["import_lines"] if r.delivery_id == delivery_id
        }
        errors = [
            (name, None, status, None)
            for name in TABLES
            if f"{name}.csv" not in file_names
        ]
        keys, seen = {record.key for record in records if record.row}, set()
        for record in sorted(records, key=lambda record: record.line.line_no):
            reason, columns = status, []
            if status == "bad_line" and record.fault:
                reason = record.fault
                columns = (
                    record.missing
                    or [name for name, _ in record.outside_domain]
                    or [None]
                )
            elif status == "duplicate_key":
                if record.key in existing or record.key in seen:
                    columns = record.row._fields
                seen.add(record.key)
            elif status == "orphan":
                parents = record.parents.items()
                columns = [
                    name
                    for name, key in parents
                    if not (key in existing or key in keys)
                ]
            errors += [
                (record.table, record.line.line_no, reason, name)
                for name in columns[:1]
            ]
        existing |= keys if status == "loaded" else set()
        errors.sort(key=lambda error: (LOAD_ORDER.index(error[0]), error[1]))
        for index, (table, *details) in enumerate(errors):
            yield delivery_id, f"{table}.csv", *details, index == 0


def join_lines(lines):
    """Merge multiline CSV records, returning each as its first line with the full record text."""
    records = []
    for line in sorted(
        lines, key=lambda line: (line.delivery_id, line.file_name, line.line_no)
    ):
        last = records[-1] if records and records[-1][1:3] == line[1:3] else None
        if last and last.line_no > 1 and last.line_text.count('"') % 2:
            records[-1] = last._replace(line_text=f"{last.line_text}\n{line.line_text}")
        else:
            records.append(line)
    return records


def format_csv_record(table_name, row, sep):
    """Serialize a row in the CSV export format."""

    def format_field(field, value):
        if field.kind == "time" and value is not None:
            return f"{value // 3600:02}:{value // 60 % 60:02}:{value % 60:02}"
        if value == "" or set(str(value)) & set(sep + '"\r\n'):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return sep.join(map(format_field, TABLES[table_name].fields, row))


def get_loaded_records(results):
    return [
        record
        for _, status, records in results
        if status == "loaded"
        for record in records
    ]


def validate_lines(tables):
    """Return (record, outcome) for every data line, accepting or rejecting lines individually."""
    records = read_records(tables["import_lines"])
    existing = get_primary_keys(tables)
    outcomes, candidates = {}, {}
    for record in records:
        if record.fault or record.key in existing or record.key in candidates:
            outcomes[record.line] = record.fault or "duplicate_key"
        else:
            candidates[record.key] = record

    def is_orphan(record):
        return any(
            key not in existing and key not in candidates
            for key in record.parents.values()
        )

    while orphans := list(filter(is_orphan, candidates.values())):
        for record in orphans:
            outcomes[record.line] = "orphan"
            del candidates[record.key]
    return [(record, outcomes.get(record.line, "loaded")) for record in records]
