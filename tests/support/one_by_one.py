"""Sequential, in-memory reference implementation of the write rules for testing the Spark jobs."""

from collections import defaultdict

from peerlake.schema import NUMBERED_TABLES
from tests.support.tables import ROW_TYPES

STATES = ("Start", "Success", "Failure")


class ReferenceProcessor:
    """Process requests sequentially and apply the accepted ones to `tables`."""

    def __init__(self, tables, latest_pass=False):
        self.tables = {name: list(rows) for name, rows in tables.items()}
        self.latest_pass = latest_pass
        self.peers = {peer.nickname for peer in tables["peers"]}
        self.caps = {task.title: task.max_xp for task in tables["tasks"]}
        self.checks = {check.id: check for check in tables["checks"]}
        self.highest = {
            name: max(tables[name], default=[0])[0] for name in NUMBERED_TABLES
        }
        self.ledger_places = defaultdict(list)
        for index, row in enumerate(tables["transferred_points"]):
            self.ledger_places[row.checking_peer, row.checked_peer].append(index)
        self.checks_of = defaultdict(list)
        for check in tables["checks"]:
            self.checks_of[check.peer, check.task].append(check.id)
        self.events = {"p2p": defaultdict(list), "verter": defaultdict(list)}
        for name, events_by_check in self.events.items():
            for event in sorted(tables[name]):
                if event.check_id in self.checks:
                    events_by_check[event.check_id].append(event)

    def take_all(self, requests):
        """Process deduplicated requests and return (request, outcome, check_id, row_id) tuples."""
        handlers = {"review": self._review, "grading": self._grading, "xp": self._award}
        log = []
        for request in sorted(set(requests), key=lambda request: request.seq):
            result = handlers.get(request.kind, lambda _: "invalid_request")(request)
            if isinstance(result, str):
                log.append((request, result, None, None))
            else:
                log.append((request, "accepted", result.check_id, result.id))
        return log

    def award_refusal(self, check_id, amount):
        if check_id not in self.checks or amount is None:
            return "invalid_request"
        for events_by_check in self.events.values():
            if (
                events_by_check[check_id]
                and events_by_check[check_id][-1].state != "Success"
            ):
                return "check_not_successful"
        if amount > self.caps.get(self.checks[check_id].task, amount):
            return "xp_over_cap"
        return None

    def pay(self, reviewer, peer):
        ledger = self.tables["transferred_points"]
        indices = self.ledger_places[reviewer, peer]
        for index in indices:
            ledger[index] = ledger[index]._replace(
                points_amount=ledger[index].points_amount + 1
            )
        if not indices:
            indices.append(len(ledger))
            self._add("transferred_points", reviewer, peer, 1)

    def _add(self, table_name, *values):
        self.highest[table_name] += 1
        row = ROW_TYPES[table_name](self.highest[table_name], *values)
        self.tables[table_name].append(row)
        if table_name in self.events:
            self.events[table_name][row.check_id].append(row)
        return row

    def _reviews_of(self, request):
        check_ids = self.checks_of[request.peer, request.task]
        return sorted(
            event for check_id in check_ids for event in self.events["p2p"][check_id]
        )

    def _review(self, request):
        reviewer = request.checking_peer
        has_valid_refs = {
            request.peer,
            reviewer,
        } <= self.peers and request.task in self.caps
        if not has_valid_refs or not _is_valid_event(request):
            return "invalid_request"
        reviews = [
            event
            for event in self._reviews_of(request)
            if event.checking_peer == reviewer
        ]
        is_open = bool(reviews) and reviews[-1].state == "Start"
        if request.state == "Start":
            if is_open:
                return "review_already_open"
            check = self._add(
                "checks", request.peer, request.task, request.request_date
            )
            self.checks[check.id] = check
            self.checks_of[check.peer, check.task].append(check.id)
            self.pay(reviewer, request.peer)
            return self._add("p2p", check.id, reviewer, "Start", request.time_s)
        if not is_open:
            return "no_open_review"
        check_id = max(event.check_id for event in reviews)
        return self._add("p2p", check_id, reviewer, request.state, request.time_s)

    def _grading(self, request):
        if not _is_valid_event(request):
            return "invalid_request"
        reviews = self._reviews_of(request)
        passes = [event for event in reviews if event.state == "Success"]
        if self.latest_pass:
            reviews = sorted(
                passes, key=lambda e: (self.checks[e.check_id].check_date, e.time_s)
            )
        if not reviews or reviews[-1].check_id not in {
            event.check_id for event in passes
        }:
            return "review_not_passed"
        check_id = reviews[-1].check_id
        seen_states = {event.state for event in self.events["verter"][check_id]} & set(
            STATES
        )
        if request.state == "Start" and "Start" in seen_states:
            return "grading_already_started"
        if request.state != "Start" and seen_states != {"Start"}:
            return "no_open_grading"
        return self._add("verter", check_id, request.state, request.time_s)

    def _award(self, request):
        award = (request.check_id, request.xp_amount)
        return self.award_refusal(*award) or self._add("xp", *award)


def _is_valid_event(request):
    return (
        request.state in STATES
        and request.time_s is not None
        and 0 <= request.time_s < 86_400
    )
