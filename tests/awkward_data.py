"""Synthetic raw tables that conform to the schemas but are full of edge cases.

The data is skewed: one user sends a third of the events, mostly in one session, and one event id is
duplicated hundreds of times. Timestamps have ties, arrive out of order, and span midnights, a year
boundary and a daylight-saving gap. The malformed JSON and CSV records are intentional.
"""

import random
from datetime import date, datetime, timedelta

from waymark.sources.csv_exports import EVENT_HEADER
from waymark.sources.schemas import USER_COLUMNS

BOT = "user-000"
EVENT_PREREQUISITES = {
    "signup": None,
    "app_opened": "signup",
    "onboarding_started": "signup",
    "onboarding_completed": "onboarding_started",
    "project_created": "onboarding_completed",
    "document_uploaded": "project_created",
    "ai_assistant_opened": "project_created",
    "ai_query_submitted": "ai_assistant_opened",
    "ai_response_received": "ai_query_submitted",
    "ai_response_rated": "ai_response_received",
    "output_saved": "ai_response_received",
    "subscription_started": "onboarding_completed",
    "subscription_cancelled": "subscription_started",
}
EVENT_NAMES = [
    *EVENT_PREREQUISITES,
    *["ai_query_submitted", "ai_response_received"] * 3,
    *[None, "", "APP_OPENED", "output_saved ", "écran"],
]
SIGNUP_DATES = [
    date(2024, 11, 30),
    date(2024, 12, 30),
    date(2024, 12, 31),
    date(2025, 3, 9),
]
TIME_OF_DAY_SECONDS = [
    0,
    0,
    60,
    60.000001,
    1800,
    3600.000001,
    7170,
    7230,
    9000,
    10800,
    86370,
    86399.5,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2029, 12, 31, 23, 59, 59, 999999),
    datetime(2030, 1, 1),
]
PROPERTIES = [
    *['{"model":"large","status":"ok","latency_ms":%d,"rating":4}'] * 8,
    '{"model": "small", "status": "error", "latency_ms": "%d", "rating": "05"}',
    '{"status":"OK","latency_ms":%d,"rating":6}',
    '{"model":"","status":null,"latency_ms":-%d,"rating":0}',
    '{"model":"large","status":"timeout","latency_ms":%d.5,"rating":"n/a"}',
    '{"model":"large","latency_ms":1000000%d,"error":{"status":"ok","latency_ms":1}}',
    '{"model":"large","status":"ok","latency_ms":"%d\\n"}',
    '{"model":"cut","status":"ok","latency_ms":%d',
    '{"model":"trailing","latency_ms":%d} x',
    '{"model":"closed twice","latency_ms":%d}}',
    "{'model':'single quotes','latency_ms':%d}",
    '[{"model":"array","latency_ms":%d}]',
    "%d",
]
FILE_NAMES = ["export 1+é%.csv", "_hidden", "node:1/all*[a].csv.gz", "", "plain.csv"]
TIMESTAMP_STRINGS = [
    *["2025-01-05 10:00:00", "2025-03-09 02:30:00.5", "2025-01-06 23:59:59.123456"] * 4,
    *[
        "",
        "2099-01-01 00:00:00",
        "2025-02-30 10:00:00",
        "2025-01-05T10:00:00",
        "2025-01-05",
    ],
    *[
        "2025-01-05 24:00:00",
        "2025-01-05 10:00:00.1234567",
        " 2025-01-05 10:00:00",
        "n/a",
    ],
]


def generate_raw_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    users = [_generate_user(rng, f"user-{i:03}") for i in range(260)]
    users += [_generate_user(rng, user_id) for user_id in ("", "USER-001", "üser")]
    steps = [
        ("plain", 10, "signup"),
        ("plain", 30, "project_created"),
        ("plain", 20, "app_opened"),
    ]
    steps += [
        ("late", 1, "unsent"),
        ("late", 2, "signup"),
        ("late", 3, "signup"),
        ("one", 5, ""),
    ]
    return {
        "app_users": users,
        "app_events": _generate_events(rng, users[:230] + users[-3:]),
        "user_revisions": _generate_revisions(rng),
        "user_lines": _generate_csv_lines(
            rng, USER_COLUMNS, [_generate_user_fields(rng) for _ in range(80)]
        ),
        "event_lines": _generate_csv_lines(
            rng, EVENT_HEADER, [_generate_event_fields(rng) for _ in range(600)]
        ),
        "event_kinds": [
            (name, "area", prerequisite)
            for name, prerequisite in EVENT_PREREQUISITES.items()
        ],
        "funnel_steps": steps,
        "acquisition_spend": _generate_spend(random.Random(seed), users),
        "roadmap_ideas": [_generate_idea(rng, i) for i in range(40)],
    }


def _generate_user(rng: random.Random, user_id: str | None) -> dict:
    return {
        "user_id": user_id,
        "signup_date": rng.choice(SIGNUP_DATES),
        "country": rng.choice([*["US"] * 6, "us", "DE ", "", "all", None]),
        "device": rng.choice([*["desktop", "mobile"] * 6, "tablet", "Mobile", None]),
        "acquisition_channel": rng.choice(
            ["organic", "a,b", 'say "hi"', "réf", "social", None]
        ),
        "age_group": rng.choice(["18-24", "55+", None]),
        "experiment_group": rng.choice(
            [*["control", "treatment"] * 9, "Treatment", None]
        ),
        "plan": rng.choice(["free", "free", "pro", "enterprise", "Pro", None]),
    }


def _generate_events(rng: random.Random, users: list[dict]) -> list[dict]:
    rows = []
    for ingest_seq in range(-100, 12000, 3):
        user = (
            users[0]
            if rng.random() < 1 / 3
            else users[int(rng.random() ** 2 * len(users))]
        )
        event_ts = datetime.combine(
            user["signup_date"], datetime.min.time()
        ) + timedelta(
            days=rng.choice([-1, 0, 0, 0, 0, 1, 6, 7, 14, 29, 30, 31, 62, 63]),
            seconds=rng.choice(TIME_OF_DAY_SECONDS),
        )
        delay = timedelta(seconds=rng.choice([-5, 0, 2, 72 * 3600, 72 * 3600 + 1]))
        duplicate_id = f"event-{rng.randrange(-100, 12000, 3)}"
        rows.append(
            {
                "ingest_seq": ingest_seq,
                "event_id": rng.choice(
                    [*[f"event-{ingest_seq}"] * 16, duplicate_id, None, "", "hot"]
                ),
                "user_id": rng.choice([*[user["user_id"]] * 30, None, "stranger"]),
                "event_ts": (
                    rng.choice(EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.04
                    else event_ts
                ),
                "event_name": rng.choice(EVENT_NAMES),
                "session_id": rng.choice(
                    [*["shared"] * 6, "", None, f"s{rng.randrange(9)}"]
                ),
                "platform": rng.choice(["desktop", "mobile", "", None]),
                "feature": rng.choice([None, "workspace", " é "]),
                "experiment_group": rng.choice(
                    [user["experiment_group"], "control", None]
                ),
                "properties": rng.choice([None, *[rng.choice(PROPERTIES)] * 9]),
                "received_at": (event_ts + delay).replace(microsecond=0),
            }
        )
        if rows[-1]["properties"]:
            rows[-1]["properties"] %= rng.randrange(100, 200_000)
    rows[0].update(
        event_id=None, user_id=BOT, event_ts=datetime(2025, 6, 1), platform="watch"
    )
    rng.shuffle(rows)
    return rows


def _generate_revisions(rng: random.Random) -> list[dict]:
    rows = []
    for revision_id in range(150):
        user_id = rng.choice(
            [BOT, f"user-{rng.randrange(245, 275):03}", f"new-{revision_id % 9}"]
        )
        row = _generate_user(rng, user_id) | {
            "revision_id": revision_id,
            "exported_at": datetime(2025, 5, rng.randrange(1, 4)),
        }
        if rng.random() < 0.2:
            row[rng.choice(["user_id", "signup_date", "exported_at"])] = None
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_user_fields(rng: random.Random) -> list[str]:
    signup = rng.choice(
        [*["2025-01-01"] * 6, "", "2025-02-30", "2025-1-1", "01/02/2025"]
    )
    user_id = rng.choice([*[f"u{rng.randrange(40)}"] * 9, ""])
    return [
        user_id,
        signup,
        rng.choice(["NA", " US", "a,b", ""]),
        "mobile",
        "",
        "55+",
        "control",
        "pro",
    ]


def _generate_event_fields(rng: random.Random) -> list[str]:
    return [
        rng.choice([*[f"e{rng.randrange(900)}"] * 9, ""]),
        rng.choice([*[f"u{rng.randrange(45)}"] * 9, ""]),
        rng.choice(TIMESTAMP_STRINGS),
        rng.choice(EVENT_NAMES) or "",
        rng.choice(["s1", "#s2", "null", " "]),
        rng.choice(["NA", "", "back\\"]),
        rng.choice(["", 'a "b", c', '"', " padded ", "é"]),
        "control",
    ]


def _generate_csv_lines(
    rng: random.Random, header: tuple[str, ...], records: list[list[str]]
) -> list[tuple]:
    lines = []
    for i, fields in enumerate(records):
        quote_all = rng.random() < 0.2
        text = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set('",')
                else field
            )
            for field in fields
        )
        malformed_lines = [
            "",
            ",".join(header),
            text[:-9],
            f"{text},extra",
            f'"{text}',
            f'{text}"x',
        ]
        file_name = FILE_NAMES[i * len(FILE_NAMES) // len(records)]
        lines.append((2 * i, file_name, rng.choice([*[text] * 24, *malformed_lines])))
    return lines


def _generate_spend(rng: random.Random, users: list[dict]) -> list[tuple]:
    charges = [
        (
            i,
            rng.choice([user["acquisition_channel"]] * 5 + [None, "podcast"]),
            rng.choice([user["signup_date"]] * 5 + [None, date(2023, 1, 1)]),
            rng.choice([None, 0, -701, 1009, 1009, 30_011]),
        )
        for i, user in enumerate(users[:90])
    ]
    return charges + charges[:10]


def _generate_idea(rng: random.Random, idea_id: int) -> tuple:
    invalid_values = [None, float("nan"), float("inf")]
    return (
        idea_id,
        f"Idea {idea_id}",
        rng.choice([None, "signup", "output_saved", "unsent"]),
        rng.choice([*[0.125, 1.0] * 8, *invalid_values]),
        rng.choice([*[0.25, 3.0] * 8, *invalid_values]),
        rng.choice([*[0.3, 0.7] * 8, *invalid_values]),
        rng.choice([*[0.5, 2.0] * 8, 0.0, -1.0, *invalid_values]),
    )
