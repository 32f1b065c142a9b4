"""Small input tables in which nearly every value is an edge case. All data is synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from ticketloom.vocabulary import CATEGORIES, ISSUE_FIELDS, REPORT_COLUMNS, SEGMENTS

BUSINESS_IDS = [-3, 0, *range(1, 38), 2**62]
USER_IDS = [-1, 0, *range(1, 60)]
TICKET_IDS = [-7, 0, *range(1, 58), 2**62 + 1]
PERSON_IDS = [None, 0, 7, 8, 9]
EMAILS = [
    *(
        f"{name}@{domain}.example"
        for name in ("ann", "bo", "cy", "di")
        for domain in ("a", "b", "c", "d")
    ),
    *[
        None,
        "",
        " ",
        "ANN@a.example",
        "\xa0bo@b.example\t",
        "x@a.example@z",
        "x@",
        "@",
        "none",
        "é🙂@A.example",
    ],
]
TEXTS = [
    *[
        None,
        "",
        " ",
        " \n",
        "plain",
        ' padded, "quoted" ',
        "two\r\nlines\n",
        "a\rb",
        "back\\slash\\",
        '\\"',
    ],
    *[
        "{summary} $1 {{x}}",
        "One. Two!\xa0Three?",
        "It ends. Here.",
        "nan",
        "null",
        "#1 it's",
        "🙂 \uffee 𝐀",
    ],
]
BODIES = [
    *TEXTS,
    *[
        "<p>Hello **there**</p>",
        "<b> __ </b>",
        "a < b and c > d",
        "x <> y <",
        "<a\nhref=x>go</a>",
        "a\n \n\t\nb",
    ],
    *[
        "The LOGIN loop.",
        "login loops",
        "prelogin loop",
        "𝐀login loop",
        "login  loop",
        "c++ client!",
        "abc++ client",
    ],
    *[
        "a 5,000 cap (max. 3)",
        "???",
        "why???",
        "Écran figé: transfer held",
        "login_ loop",
        "a\\Eb or a\\eb",
    ],
]
RAW_TAGS = [
    *[
        None,
        "",
        " ",
        "login loop",
        " Login Loop",
        "login loops",
        "login lop",
        "logn lop",
        "login lo0p",
        "login l🙂op",
    ],
    *[
        "transfer held",
        "transfer hold",
        "transfer told",
        "5,000 cap",
        "écran figé",
        "ecran figé",
    ],
    *["timeout", "timeouts", "me@x", "on 2024-01-02", "ref 123456789"],
]
TAXONOMY = [
    (
        "Sign-in Problem",
        'Cannot "get" in\n',
        ["login loop", "Login Loop ", None, " ", "timeout"],
    ),
    ("Payout Delay", None, ["transfer held", "5,000 cap", "(max. 3)"]),
    (
        "Compliance Review",
        "Paused \\ {summary}",
        ["TRANSFER HELD", "c++ client", "???", "a\\Eb"],
    ),
    ("Écran", "🙂", ["écran figé"]),
    ("Unused", "", None),
]
TAG_NAMES = [name for name, _, _ in TAXONOMY]
NAME_LISTS = [
    *[
        "",
        " , ",
        "Sign-in Problem",
        "Payout Delay,Sign-in Problem",
        " Sign-in Problem ,\xa0Payout Delay, Payout Delay",
    ],
    *["payout delay", "Écran, Compliance Review, Payout Delay", "Ecran,Made Up"],
]
CATEGORY_TEXTS = [
    *CATEGORIES,
    "KYC & Verification",
    " kyc & verification\n",
    "OTHER",
    "Billing",
    "",
    "\t",
    None,
]
COMPONENTS = ["Gate", " gate\u3000", "Ledger", "Écran", "", " ", None]
ANCHOR_DATES = [
    datetime(*day, tzinfo=timezone.utc)
    for day in [(2024, 12, 2), (2025, 1, 1), (2025, 3, 9), (2025, 6, 30)]
]
ABSENT = object()


class EdgeCaseTableGenerator:
    """Generate all tables by sampling the value pools above. Key uniqueness and duplicates match the input contract."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "fct_orders": self.with_copies(
                [self.order(order_id) for order_id in range(400)]
            ),
            "dim_businesses": [
                self.business(business_id) for business_id in BUSINESS_IDS
            ],
            "dim_users": [
                (user_id, self.pick(*EMAILS), self.pick(None, None, self.instant()))
                for user_id in USER_IDS
            ],
            "bridge_business_users": self.with_copies(
                [self.membership() for _ in range(70)]
            ),
            "support_tickets": [self.ticket(ticket_id) for ticket_id in TICKET_IDS],
            "ticket_comments": self.with_copies(
                [self.comment(comment_id) for comment_id in range(-5, 250)]
            ),
            "ticket_lines": list(
                enumerate(self.with_copies([self.line() for _ in range(150)]))
            ),
            "ticket_metadata": [
                self.listing(row_no) for row_no in self.random.sample(range(500), 110)
            ],
            "model_calls": self.with_copies(
                [self.call(call_id) for call_id in self.random.sample(range(5000), 800)]
            ),
            "issue_rows": [
                (i, *row)
                for i, row in enumerate(
                    self.with_copies([self.issue() for _ in range(200)])
                )
            ],
            "report_records": list(
                enumerate(self.with_copies([self.record() for _ in range(60)]))
            ),
            "issue_taxonomy": TAXONOMY,
            "closing_notes": self.with_copies(
                [self.note(note_id) for note_id in range(150)]
            ),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, pool, max_size):
        return self.random.choices(pool, k=self.random.randint(0, max_size))

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.08 else default

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def instant(self):
        hours = self.pick(-24, 0, 0, 3, 24, 72, 144, 720)
        return self.pick(*ANCHOR_DATES) + timedelta(
            hours=hours, microseconds=self.pick(0, 0, 0, 1, -1, 250_000)
        )

    def business_id(self):
        return self.rarely(
            self.pick(1, self.pick(*BUSINESS_IDS), self.pick(*BUSINESS_IDS)), None, 999
        )

    def ticket_id(self):
        return self.rarely(self.pick(*TICKET_IDS), 1, 998, 999)

    def json_object(self, **fields):
        present_fields = {
            key: value for key, value in fields.items() if value is not ABSENT
        }
        return json.dumps(present_fields, ensure_ascii=self.pick(True, False))

    def order(self, order_id):
        order_date = self.pick(
            date(2024, 1, 1),
            date(2024, 7, 1),
            *(anchor.date() for anchor in ANCHOR_DATES),
        )
        order_date += timedelta(days=self.pick(-8, -7, -1, 0, 1, 7, 8))
        status = self.rarely(
            self.pick("paid", "paid", "paid", "expired"), "Paid", " paid", None
        )
        amount = self.pick(
            None, *map(Decimal, ("0", "-5.50", "10", "10", "0.10", "1234567890.12"))
        )
        return (
            order_id,
            self.business_id(),
            status,
            self.rarely(order_date, None),
            amount,
            self.instant(),
        )

    def business(self, business_id):
        status = self.pick(
            "success", "success", "expired", "pending", "Success", "", None
        )
        pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc)
        timestamps = [
            self.pick(None, self.instant(), self.instant(), pre_epoch) for _ in range(2)
        ]
        return (
            business_id,
            self.pick(*EMAILS),
            status,
            *timestamps,
            self.pick(None, None, None, self.instant()),
        )

    def note(self, note_id):
        templates = ["Step {}. ", "STEP\xa0 {}!\r\n", "step {}\n"]
        steps = "".join(
            self.pick(*templates).format(step) for step in self.some(range(60), 12)
        )
        return (
            note_id,
            self.ticket_id(),
            self.pick(*PERSON_IDS),
            self.pick(steps, self.pick(*TEXTS)),
            self.instant(),
        )

    def membership(self):
        user_id = self.rarely(self.pick(*USER_IDS), None, 999)
        return (
            self.business_id(),
            user_id,
            self.pick(None, "", "owner", "Owner", "admin,finance", "\uffee", "🙂"),
        )

    def ticket(self, ticket_id):
        return (
            *(
                ticket_id,
                self.pick(*PERSON_IDS),
                self.pick(*EMAILS),
                self.pick(*TEXTS),
                self.pick("open", None),
            ),
            *(
                self.pick("urgent", "Urgent", "low", None),
                self.pick("web", None),
                self.instant(),
                self.instant(),
            ),
            *(
                self.pick(None, self.instant()),
                self.pick(None, ticket_id, ticket_id - 1, self.ticket_id()),
            ),
            *(
                self.pick("good", "bad", "Good", None),
                self.pick(*CATEGORIES[:2], "none", None),
            ),
            self.pick(
                None,
                self.some([*TAG_NAMES, None, "Made Up"], 3),
                self.some(TAG_NAMES, 3),
            ),
        )

    def comment(self, comment_id):
        return (
            comment_id,
            self.ticket_id(),
            self.pick(*PERSON_IDS),
            self.pick(*BODIES),
            self.instant(),
        )

    def line(self):
        def make_comment():
            comment = {"author_id": self.pick(*PERSON_IDS), "body": self.pick(*BODIES)}
            return self.rarely(
                comment,
                None,
                {},
                {"body": "anonymous"},
                {"body": 5},
                {"author_id": "7"},
                "text",
                [],
            )

        iso_ts = self.instant().strftime("%Y-%m-%dT%H:%M:%SZ")
        line = self.json_object(
            id=self.rarely(self.ticket_id(), ABSENT, None, "12", 1.5, True, 2**63),
            requester_id=self.rarely(self.pick(*PERSON_IDS), ABSENT, "7"),
            requester_email=self.pick(*EMAILS),
            subject=self.rarely(self.pick(*TEXTS), ABSENT, 5, {}),
            status=self.pick("open", "solved", None, ABSENT),
            updated_at=self.pick(
                iso_ts,
                iso_ts,
                iso_ts,
                None,
                "last week",
                "2025-02-30T00:00:00Z",
                iso_ts[:10],
            ),
            comments=self.rarely(
                [make_comment() for _ in range(self.pick(0, 1, 2, 4))],
                ABSENT,
                None,
                {},
                "none",
            ),
            ID=self.pick(ABSENT, "ignored"),
        )
        return self.rarely(
            line,
            line[:-1],
            f" {line}\t",
            f"[{line}]",
            "",
            " ",
            "null",
            "42",
            "{'id': 7}",
            "{}",
        )

    def listing(self, row_no):
        segment = self.rarely(self.pick(*SEGMENTS), "internal", "VIP")
        ticket_id = self.rarely(self.ticket_id(), None)
        return (
            row_no,
            segment,
            ticket_id,
            self.business_id(),
            self.pick(None, -1, 0, 12),
            self.pick(*TEXTS),
        )

    def analysis(self):
        def make_issue():
            fields = {
                "category": self.pick(*CATEGORY_TEXTS),
                "error_code": self.pick("E1", 502, 1.0, None),
            }
            return self.rarely(
                {**fields, self.pick(*ISSUE_FIELDS[4:]): self.pick(*TEXTS)},
                None,
                {},
                "text",
            )

        return self.json_object(
            summary=self.rarely(
                self.pick(*TEXTS), ABSENT, 5, "Error: no", " Error: padded"
            ),
            raw_discovery_tags=self.rarely(
                self.some(RAW_TAGS, 3), ABSENT, None, "a,b", [1], ["a", 1], [["a"]]
            ),
            technical_issues=self.rarely(
                [make_issue() for _ in range(self.pick(0, 1, 1, 3))],
                ABSENT,
                None,
                "none",
                {},
            ),
        )

    def call(self, call_id):
        stage = self.rarely(self.pick("extract", "tag"), "other")
        tags_json = self.json_object(
            tag_names=self.rarely(self.pick(*NAME_LISTS), ABSENT, None, 5, ["Écran"])
        )
        text = self.analysis() if stage == "extract" else tags_json
        parseable = self.pick(
            text,
            f"\xa0```json\n{text}\n```\n",
            f"```\r\n{text}\r\nend",
            text.replace("'", "\\'"),
        )
        malformed = self.pick(
            None,
            "",
            text[:-1],
            f"Sure: {text}",
            f"```{text}```",
            f"```\n{text}",
            f"[{text}]",
            "null",
        )
        status = self.pick(200, 200, 200, 200, 429, 500, None)
        latency = self.pick(None, 0, 900)
        response = self.pick(parseable, malformed)
        return (
            call_id,
            stage,
            self.ticket_id(),
            self.pick("a", "b"),
            self.instant(),
            latency,
            status,
            response,
        )

    def issue(self):
        fields = {field: self.pick(*TEXTS) for field in ISSUE_FIELDS}
        fields.update(
            category=self.pick(*CATEGORY_TEXTS),
            error_code=self.pick("E1", " e1", "E2", "010", "10", "", None),
            affected_component=self.pick(*COMPONENTS),
            resolution=self.pick(None, "", "\n", "Fixed it"),
        )
        business = (
            self.business_id(),
            self.rarely(self.pick(*SEGMENTS), "internal", ""),
            self.pick(None, -1, 0, 12),
        )
        tags = self.rarely(self.some(RAW_TAGS, 3), None)
        return (
            self.ticket_id(),
            *business,
            self.pick(*TEXTS),
            tags,
            *fields.values(),
            self.instant(),
        )

    def record(self):
        def make_link(prefix, entity_id):
            variants = [
                f'=HYPERLINK("{prefix}{entity_id}", "{entity_id}")',
                f"{prefix}{entity_id}",
                f"{entity_id}",
            ]
            return self.rarely(
                self.pick(*variants),
                "#REF!",
                "=HYPERLINK()",
                "",
                " 5",
                "5\n",
                "٥",
                "007",
            )

        cells = {name: self.pick(*TEXTS) for name in REPORT_COLUMNS}
        cells.update(
            ticket_id=make_link(
                "https://helpdesk.example/tickets/", self.pick(*TICKET_IDS[:25])
            ),
            business_id=make_link(
                "https://admin.example/businesses/", self.business_id()
            ),
            business_order_count=self.pick("12", "", "nan", "12.0", "-1"),
            subcategory=self.pick(*NAME_LISTS),
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(cells.values())
        csv_row = buffer.getvalue()[:-2]
        malformed_rows = [
            csv_row[: len(csv_row) // 2],
            f"{csv_row},extra",
            f'{csv_row}"',
            f"{csv_row}\n{csv_row}",
        ]
        return self.pick(
            csv_row,
            csv_row,
            csv_row,
            self.pick(*malformed_rows, ",".join(REPORT_COLUMNS), ""),
        )
