"""Generate small random edge-case tables that satisfy only the documented guarantees.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from short
lists, so ties, exact boundary values, duplicates and key skew are common.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from logweir.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table

TOPICS = (
    *("payments", "payments", "catalog", "tasks", "user-events", "global-events"),
    *("sensor-events", "sensor-rr", "Odd topic/é=%41:*", "", "007"),
)
KEYS = (
    "hot",
    "hot",
    "hot",
    "a",
    "A",
    " a",
    "",
    None,
    "null",
    "ключ",
    "🙂",
    "\uffff",
    "k" * 41,
)
DEVICES = (
    "cuff-0",
    "cuff-0",
    "cuff-0",
    "cuff-1",
    "Cuff-1",
    "scale-2",
    "scale-3",
    "",
    "é 5",
    None,
)
GROUPS = ("workers", "workers", "settlement", "billing", "")
CONSUMERS = ("c1", "c1", "c1", "c2", "C2", "", "ç", "🙂")
DAYS = [datetime(2025, 3, day) for day in (3, 5, 8, 8, 9, 9, 12, 12)]
STEPS_S = (0, 0, 5, 20, 25, 60, 65, 1800, 3600, 7200, 9000, 10800, -5, -7200)
JITTER_US = (0, 0, 0, 0, 1, -1, 999, 1000, -1000)

PAYMENTS = (
    *[json.dumps({"amount_cents": cents}) for cents in (1, 7, 250, 10**12)] * 8,
    *(
        json.dumps({"amount_cents": invalid})
        for invalid in (0, -1, 10**12 + 1, 10**30, 5.0, "5", None)
    ),
    *(
        json.dumps({"amount_cents": invalid})
        for invalid in (True, [5], {"amount_cents": 5})
    ),
    *(
        ' {"x": {"y": [1]}, "amount_cents" : 9}\n',
        '{"amount_cents":1e2}',
        '{"AMOUNT_CENTS":5}',
    ),
    *(
        '{"amount_cents":5}x',
        '{"amount_cents":5}{}',
        '{"amount_cents":5},"end"',
        "{}",
        "[]",
    ),
    *("{'amount_cents':5}", '[{"amount_cents":5}]', '{"amount_cents":5', "null", "5"),
    *("", " ", None, '{"amount_cents":5,"x":1,"x":2}'),
    *(
        '{"amount_cents":5},"end"]',
        '{"amount_cents":5},0]',
        '{"amount_cents":05}',
        '"{}"',
    ),
)
VALUES = (
    *("v1", "v2", "", None, "NULL", "tab\there", "line\nbreak"),
    *("task-7", "task-07 task-", "Task-7"),
    *(
        "p-reading-1",
        "p-reading-2",
        "p-reading-3",
        "p-reading-4\n",
        "a-reading-1-reading-5",
    ),
    *("-reading-1", "q\n-reading-" + "9" * 18, "p-reading-" + "9" * 19, "p-reading-٣"),
)
NUMBERS = (
    "0",
    "0",
    "0.99",
    "1",
    "1.0",
    "-3",
    " .5 ",
    "5.",
    "1e-1",
    "+0\r",
    "40",
    "1e999",
    "",
)
NOT_NUMBERS = (
    "NaN",
    "-Infinity",
    "0f",
    "0x0",
    "n/a",
    "0 0",
    "\u00a00",
    "\x010",
    "٠",
    "0_0",
)
LONGITUDES = (
    "0",
    "-1e-30",
    "0.0014",
    "0.0028",
    "0.703",
    "0.7032",
    "180",
    "-180",
    "180.1",
)
LATITUDES = ("0", "-0.0001", "0.0014", "-0.0", "90", "-90", "22.5", "22.4999", "-90.5")
BAD_TIMES = (
    *(
        "2025-02-30T00:00:00Z",
        "2025-03-08T24:00:00Z",
        "2025-03-08T00:00:60Z",
        "2025-03-08",
    ),
    *(
        "2025-03-08 00:00:00Z",
        "2025-03-08T00:00:00",
        "2025-03-08T00:00:00Z\n",
        "",
        "soon",
    ),
    *("2025-03-08T00:00Z", "2025-03-08T00:00:00+0530", "2025-03-08t00:00:00z"),
)
MESSAGE_TYPES = (*["blood_pressure"] * 6, "weight", "weight", "Weight", None)
SYSTOLICS = (*[120, 150, 151, 190] * 4, 2**31 - 1, 2**31, 151.0, "151", None)
WEIGHTS = (70, 70.0, 72.35, 1e-7, 10**25, "70", None)
WORDS = (
    "It's",
    "UP-to",
    "(Bo).",
    "ÉCOLE",
    "a\u00a0b",
    "\x01",
    "x\x02",
    "\x0b",
    '"',
    "a,,b",
    "7",
)


def write_edge_case_tables(output_dir: Path, seed: int | None) -> Path:
    """Write every standard table to ``output_dir``. If ``seed`` is None, the tables are empty."""
    generator = _TableGenerator(seed)
    for name in SCHEMAS:
        rows = getattr(generator, name, list)() if seed is not None else []
        generator.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return output_dir


class _TableGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def time(self) -> datetime:
        delta = timedelta(
            seconds=self.choice(STEPS_S), microseconds=self.choice(JITTER_US)
        )
        return self.choice(DAYS) + delta

    def time_text(self) -> str:
        if self.random() < 0.15:
            return self.choice(BAD_TIMES)
        edge_case = self.one(
            "1969-12-31T23:59:59.9995Z", "2025-03-09T02:30:00.1234567891Z"
        )
        typical = self.time().isoformat() + self.one("Z", "Z", "+05:30", "-02:00")
        return self.one(edge_case, *[typical] * 9)

    def place(self) -> tuple[str, int]:
        return self.choice(TOPICS), self.one(0, 0, 0, 1, 3, -1)

    def offset(self) -> int:
        return self.one(*[self.randrange(-2, 60)] * 9, 2**40 + self.randrange(3))

    def topic_log(self) -> list:
        record_ids = sorted({(*self.place(), self.offset()) for _ in range(900)})
        self.log = []
        for topic, partition_no, offset in record_ids:
            producer = self.one(1, 1, 2, None)
            marker = self.one(
                *[None] * 12, "COMMIT", "COMMIT", "COMMIT", "ABORT", "commit", ""
            )
            value = self.choice(PAYMENTS if topic == "payments" else VALUES)
            if topic == "payments" and producer != 1:
                value = self.choice(PAYMENTS[:4])
            message_fields = (self.choice(KEYS), value, self.time(), producer)
            metadata = (
                self.one(None, self.randrange(40)),
                offset < 45 and self.random() < 0.6,
            )
            self.log.append(
                (topic, partition_no, offset, *message_fields, *metadata, marker)
            )
        return list(self.log)

    def offset_commits(self) -> list:
        commits = [
            (
                self.choice(GROUPS),
                *self.place(),
                self.one(None, *[self.offset()] * 4),
                self.time(),
            )
            for _ in range(600)
        ]
        return [*commits, *commits[:30], ("billing", "gone", 0, 5, self.time())]

    def producer_sends(self) -> list:
        sends = []
        for message_id in range(120):
            settings = [
                *map(self.choice, (("0", "all"), (0, None), (1, 1, None), ("", None)))
            ]
            latency = self.one(None, math.nan, math.inf, -1.0, 2.5, 2.5, self.random())
            send_fields = (self.time(), self.one(0, 70, 2**31 - 1))
            outcome = (*send_fields, latency, self.one(None, -1, -2, 0, 9))
            sends.append(
                (
                    message_id,
                    self.randrange(4),
                    self.choice(TOPICS),
                    *settings,
                    *outcome,
                )
            )
        return sends + sends[:20]

    def deliveries(self) -> list:
        tasks = [row for row in self.log if row[0] == "tasks"]
        delivery_rows = []
        for delivery_id in range(-5, 700):
            row = self.choice(self.one(self.log, tasks, tasks[:2]))
            delay = timedelta(
                microseconds=self.one(-1, 0, 5_000_000, 5_000_001, 10**10, 10**10)
            )
            id_fields = (delivery_id, self.choice(GROUPS), self.choice(CONSUMERS))
            record_fields = (
                *row[:2],
                row[2] + self.one(0, 0, 0, 1),
                self.choice(VALUES),
                self.time(),
            )
            processing_ms = self.one(None, 0, 2500, 5000, 5001, 2**31 - 1)
            delivery_rows.append(
                (
                    *id_fields,
                    *record_fields,
                    self.one(row[5] + delay, self.time()),
                    processing_ms,
                )
            )
        return delivery_rows

    def payment_corrections(self) -> list:
        source_offsets = [row[1:3] for row in self.log if row[0] == "payments"]
        source_offsets += [*source_offsets[:1] * 20, (9, 9)]
        return [
            (
                correction_id,
                *self.choice(source_offsets),
                self.choice(PAYMENTS),
                self.time(),
            )
            for correction_id in range(-2, 200)
        ]

    def group_members(self) -> list:
        return [
            (name, self.choice(GROUPS), self.time(), self.one(1, None))
            + (500, 10, self.one(None, 2500))
            for name in ("c1", "c2", "", "idle")
        ]

    def price_lines(self) -> list:
        keys = [key for key in KEYS if key is not None] + ["NULL", "new"]
        values = (":v1", ":v2", ":", ":NULL", ":NULL ", ":null", ":a:b", "")
        return [
            (line_id, self.choice(keys) + self.choice(values))
            for line_id in range(-3, 40)
        ]

    def user_frames(self) -> list:
        frames = []
        for record_id in range(250):
            user = {
                "id": self.one(*range(8), 2**63 - 1, 2**63, "1", 1.0, None),
                "name": self.one("Ann", "Ann", 'Bo "B"\n', "", "é🙂", 5, None),
                "email": self.one("ann@mail.invalid", "", None, 5),
                "age": 3,
            }
            user.pop(self.one(*user, "age", "age", "email"))
            body = self.one(
                *[json.dumps(user).encode()] * 9, b"", b"[]", b'{"id":1,"name":"\xff"}'
            )
            header = self.one(*[1, 2] * 6, 3, 2**32 - 1, 2**32 + 1).to_bytes(5, "big")
            frames.append(
                (record_id, self.one(*[header + body] * 20, None, b"\0\0"), self.time())
            )
        return frames

    def gps_lines(self) -> list:
        lines = []
        for record_id in range(600):
            numbers = [
                self.choice(options)
                for options in (NUMBERS, NUMBERS, LONGITUDES, LATITUDES)
            ]
            if self.random() < 0.15:
                numbers[self.randrange(4)] = self.choice(NOT_NUMBERS)
            vehicle = self.one("0", "0", "7", "07", "", " 7", "a@b")
            fields = [vehicle, self.time_text(), *numbers, "x", ""]
            line = "\t".join(fields[: self.one(6, 6, 6, 6, 7, 8, 5, 0)])
            lines.append((record_id, self.one(None, *[line] * 30), self.time()))
        return lines

    def heartbeats(self) -> list:
        rows = [
            (
                record_id,
                self.choice(DEVICES),
                self.one(None, *[self.time_text()] * 9),
                self.time(),
            )
            for record_id in range(350)
        ]
        return rows + rows[:40]

    def device_events(self) -> list:
        events = []
        for record_id in range(600):
            pressure = {
                "pulse": self.one(60, 60, 70, None, "70", 70.0, 2**31),
                "systolic": self.choice(SYSTOLICS),
                "diastolic": self.one(80, 80, 80, 100, 101),
            }
            message = {
                "device_id": self.one(*DEVICES, 5),
                "observed_at": self.time_text(),
                "message_type": self.choice(MESSAGE_TYPES),
                "weight": self.one(*[{"kg": self.choice(WEIGHTS)}] * 5, 5),
                "blood_pressure": self.one(*[pressure] * 12, [pressure], None),
            }
            text = json.dumps(message)
            value = self.one(*[text] * 25, text[:-1], text + "}", f"[{text}]", "", None)
            events.append((record_id, self.choice(DEVICES), value, self.time()))
        return events

    def device_assignments(self) -> list:
        return [
            (device, self.one("cuff", "", None))
            + (self.one(1, 1, 2, -3), self.one(1, 2, None), self.one(1, 2))
            for device in ("cuff-0", "cuff-1", "scale-2", "scale-3", "", "unheard")
        ]

    def device_installs(self) -> list:
        event_types = (
            *["installed"] * 3,
            "uninstalled",
            "uninstalled",
            "Installed",
            None,
        )
        return [
            (
                record_id,
                self.one(*DEVICES, "unheard", f"spare-{record_id % 9}"),
                self.one(1, 1, 2, -3, None),
                self.choice(event_types),
                self.one("fault", None),
                self.time(),
            )
            for record_id in range(150)
        ]

    def documents(self) -> list:
        texts = [" ".join(self.choices(WORDS, k=self.randrange(12))) for _ in range(40)]
        return list(enumerate([*texts, *texts[:5], None, " \t", "\x00a\x1f"], -3))

    def customer(self) -> list:
        return list(enumerate(["Ann", "", None, ' "Bo"\\\n', "é🙂\x00"], -1))
