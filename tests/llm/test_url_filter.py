import random
from datetime import UTC, datetime, timedelta

from docktally.llm.url_filter import ACTIONS, filter_captures

ENTRIES_SCHEMA = "pattern string, category string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def timestamp_for_day(day: int | None) -> datetime | None:
    return (
        None if day is None else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def get_kept_flags(spark, entries: list[tuple], captures: list[tuple]) -> list[bool]:
    changelog_df = spark.createDataFrame(
        [
            (*entry[:3], timestamp_for_day(entry[3]), timestamp_for_day(entry[4]))
            for entry in entries
        ],
        ENTRIES_SCHEMA,
    )
    captures_df = spark.createDataFrame(
        [(n, url, timestamp_for_day(day)) for n, (url, day, *_) in enumerate(captures)],
        CAPTURES_SCHEMA,
    )
    return [
        row.kept
        for row in filter_captures(captures_df, changelog_df)
        .orderBy("page_id")
        .collect()
    ]


def test_applies_blocklist_as_of_fetch_time(spark):
    entries = [
        ("bets.example", "gambling", "block", 10, None),
        ("bets.example", "gambling", "block", 10, None),
        ("https://BETS.example:443/", "gambling", "remove", 20, None),
        ("*.bets.example", "gambling", "block", 30, None),
        ("bets.example/help", "gambling", "allow", 40, 50),
        ("news.example/a b", None, "block", None, 5),
        ("[2001:db8::1]", "malware", "block", 0, None),
        (None, "spam", "block", 0, None),
        ("news.example", "spam", None, 0, None),
    ]
    captures = [
        *(
            ("http://bets.example/", day, kept)
            for day, kept in (
                (9, True),
                (10, False),
                (20, True),
                (30, False),
                (None, False),
            )
        ),
        ("HTTP://user:made-up@WWW.Bets.Example.:8080?q=1", 15, False),
        ("http://notbets.example/", 15, True),
        ("http://bets.example.org/bets.example", 15, True),
        ("http://bets.example@news.example/", 15, True),
        ("http://m.bets.example/help/faq#top", 45, True),
        ("http://m.bets.example/helpless", 45, False),
        ("http://m.bets.example/help", 50, False),
        ("news.example//a%20b/c", -900, False),
        ("news.example/a%20b", 5, True),
        ("http://news.example/100%", 1, True),
        ("http://[2001:DB8::1]:80/", 1, False),
        ("http://" + "a." * 5000 + "bets.example" + "/b" * 5000, 15, False),
        (None, 15, True),
        ("", None, True),
    ]
    assert get_kept_flags(spark, entries, captures) == [kept for *_, kept in captures]


def test_filter_matches_changelog_replay_for_each_capture(spark):
    rng = random.Random(3)
    hosts = ["x.example", "a.x.example", "b.a.x.example", "y.example"]
    paths = ["", "/p", "/p/q", "/r"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["spam", None]),
            rng.choice(ACTIONS),
            rng.choice([None, *range(30)]),
            rng.choice([None, None, rng.randrange(40)]),
        )
        for _ in range(150)
    ]
    captures = [
        (f"https://{host}{path}/page", day, host, path)
        for host in hosts
        for path in paths
        for day in range(-1, 42)
    ]

    def is_allowed(day: int, host: str, path: str) -> bool:
        sorted_entries = sorted(
            entries,
            key=lambda e: (
                -99 if e[3] is None else e[3],
                ACTIONS.index(e[2]),
                99 if e[4] is None else e[4],
            ),
        )
        latest = {
            entry[:2]: entry
            for entry in sorted_entries
            if entry[3] is None or entry[3] <= day
        }
        rules = [(0, 0, False)]
        for pattern, _, action, _, expiry_day in latest.values():
            rule_host, slash, rule_path = pattern.partition("/")
            matches = f".{host}".endswith(f".{rule_host}") and f"{path}/".startswith(
                f"{slash}{rule_path}/"
            )
            if (
                matches
                and action != "remove"
                and (expiry_day is None or day < expiry_day)
            ):
                rules.append((len(rule_host), len(rule_path), action == "block"))
        return not max(rules)[2]

    assert get_kept_flags(spark, entries, captures) == [
        is_allowed(*capture[1:]) for capture in captures
    ]
