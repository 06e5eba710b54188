"""Synthetic edge-case tables. All texts and malformed lines are made up for the tests.

Values are sampled from small pools, so that ties, duplicates and boundary values are common.
"""

import json
import math
from datetime import timedelta
from random import Random

from postpulse.settings import HOME_COUNTRY
from tests.builders import at, lexicon_lines, make_post, rectangle, shape

WORDS = [
    "good",
    "bad",
    "fine",
    "day",
    "dull",
    "Good",
    "not",
    "never",
    "slang",
    "café",
    "x_y",
]
TAGS = [
    "#a",
    "#A",
    "#b",
    "#c",
    "#d",
    "#",
    "#a#b",
    "#a!",
    "#é",
    "#\uff5a",
    "#🙂",
    "#b\r",
    "x#a",
]
NOISE = [
    "RT",
    "éRT",
    "RT_",
    "@Ann",
    "@ann",
    "it's",
    "http://X.co/1",
    "ftp://y.org:21",
    "file:///z",
]
SEPARATORS = [" "] * 8 + ["  ", ",", ".", ":", "\n", "\t", "\r", "-", "\u00a0"]
COUNTS = [0, 7, 100, 1000, 2**31 - 1, None]
LATITUDES = [25.5, 30.0, 31.0, 32.25, 33.0, 33.5, 35.0, 36.0, 40.0, 40.3, 49.0]
LONGITUDES = [
    -125.0,
    -110.2,
    -110.0,
    -108.0,
    -107.5,
    -105.0,
    -102.0,
    -100.0,
    -96.0,
    -95.0,
    -89.9,
]
INVALID_COORDINATES = [
    (None, -100.0),
    (33.0, None),
    (math.nan, -100.0),
    (33.0, math.inf),
    (0.0, -0.0),
]

SHAPES = [
    shape(7, "Westland", rectangle(-110, 30, -100, 40), rectangle(-108, 33, -107, 34)),
    shape(
        5,
        "Eastland",
        [(-100, 40), (-90, 40), (-96, 35), (-90, 30), (-100, 30), (-100, 40)],
    ),
    shape(9, "Westland", rectangle(-126, 25, -124, 31), rectangle(-126, 48, -124, 50)),
    shape(2, "Abroad", rectangle(-103, 29, -101, 32), country="Elsewhere"),
    shape(8, "Uncoded", rectangle(-108, 33, -107.75, 33.25)),
    shape(11, "Twinland", [(-106, 48), (-104, 48), (-104, 48), (-105, 50)], []),
]
CODES = [
    ("Westland", "US-WL"),
    ("Eastland", "US-EL"),
    ("Twinland", "US-EL"),
    ("Abroad", "US-AB"),
]

MALFORMED_LEXICON_LINES = [
    "",
    "# a comment",
    " ",
    "a\t1\t0.5\t0",
    "a\t1\tNaN\t0\tgood#1",
    "a\t1\t1e999\t0\tgood#1",
    "a\t1\t 0.5\t0\tgood#1",
    "a\t1\t0.5d\t0\tgood#1",
    "a\t1\t0.5\t0\tgood#1  bad#1",
    "a\t1\t0.5\t0\tgood#1 bad#0",
    "a\t1\t0.5\t0\tgood#1000",
    "a\t1\t0.5\t0\tgood#1\r",
    "a\t1\t0.5\t0\t#1",
    "a\t1\t0.5\t0\t",
]
MALFORMED_SCORE_LINES = [
    "",
    "score,lat,lon",
    "1,2",
    "NaN,33,-105",
    "1,91,0",
    "1e999,0,0",
    "1,33,-105\n",
]
MALFORMED_FEED_LINES = [
    "",
    " \r",
    "null",
    "[]",
    "<html>",
    '{"id":1,"user":{"id":',
    '{"limit":{"track":"3"}}',
]


def _random_text(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", "!!!", "good day", "good  day #a"])
    tokens = rng.choices(WORDS * 2 + TAGS + NOISE, k=rng.randint(1, 9))
    return "".join(token + rng.choice(SEPARATORS) for token in tokens)


def _random_coordinates(rng: Random) -> tuple[float, float]:
    return rng.choice(LATITUDES), rng.choice(LONGITUDES)


def _random_delivery(rng: Random, post_id: int) -> dict:
    minute = rng.choice([rng.randrange(-10, 80) / 2, rng.randrange(55, 130), 420, -500])
    delay = rng.choice([0, 0.5, 0.5, 1, 30, 600, 600.001, -90, 7200])
    is_retweet = rng.random() < 0.35
    user_id = rng.choice([1, 1, 1, *range(2, 12)])
    return make_post(
        "good day http://r.co" if user_id == 11 else _random_text(rng),
        minute,
        rng.choice(
            [_random_coordinates(rng)] * 5
            + [None, None, rng.choice(INVALID_COORDINATES)]
        ),
        post_id=post_id,
        received_at=at(minute, delay),
        user_id=user_id,
        lang=rng.choice(["en"] * 12 + ["EN", "es", "und", "", None]),
        retweeted_status=(rng.choice(COUNTS),) if is_retweet else None,
        original_post_id=rng.choice([3, 3, None, *range(40)]) if is_retweet else None,
        original_user_id=rng.choice([None, *range(1, 14)]) if is_retweet else None,
    )


def generate_deliveries() -> list[dict]:
    """Generate posts, including exact duplicates and redeliveries with conflicting values."""
    rng = Random(1)
    deliveries = [_random_delivery(rng, rng.randrange(500)) for _ in range(800)]
    rows = list(
        {(row["post_id"], row["received_at"]): row for row in deliveries}.values()
    )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _random_payload(rng: Random) -> str:
    post = {
        "id": rng.choice([rng.randrange(520)] * 9 + ["7", 2**63, 1.0]),
        "created_at": rng.choice(
            ["Sun Nov 03 08:00:01 +0000 2024", "Fri Nov 02 23:30:00 -0730 2024"] * 4
            + ["Sun Nov 31 08:00:00 +0000 2024", 5]
        ),
        "user": rng.choice([{"id": 4}] * 9 + ["ann", {}]),
        "text": rng.choice([_random_text(rng)] * 4 + [12, {"a": 1}]),
        "lang": rng.choice(["en", None, True]),
        "geo": rng.choice(
            [None, "here", {"latitude": 33, "longitude": "1"}, {"longitude": 0.5}]
        ),
        "retweeted_status": rng.choice(
            [None, {"retweet_count": 5}, {"retweet_count": 2**31}]
        ),
    }
    delete_event = {"delete": {"status": {"id": rng.randrange(520)}}}
    payload = rng.choice(
        [post] * 6 + [delete_event, delete_event | post, {"limit": {"track": 3}}]
    )
    return json.dumps(dict(rng.sample(list(payload.items()), len(payload))))


def _random_sense_line(rng: Random) -> str:
    vocabulary = [word for word in WORDS if word not in ("slang", "Good")] + [
        f"w{n}" for n in range(70)
    ]
    terms = [
        f"{word}#{rng.choice(['1', '2', '03', '6'])}"
        for word in rng.choices(vocabulary, k=3)
    ]
    scores = rng.choice(
        [("0", "0")] * 4 + [("0.5", ".125"), ("+0", "2.5E-1"), ("1.", "1")]
    )
    return "\t".join([rng.choice("anrvs"), "1", *scores, " ".join(terms), 'a "gloss'])


def _random_address(rng: Random) -> str | None:
    state = rng.choice(["Westland", "Eastland", "Twinland", "westland", "Uncoded", ""])
    postcode = rng.choice(
        [", 787", ", 787;788", ", 787-12", ",787", ",7", ", ", ",;12", "", ""]
    )
    country = rng.choice([HOME_COUNTRY] * 6 + ["Elsewhere", f"{HOME_COUNTRY} "])
    return rng.choice(
        [f"1 A St, Town, {state}{postcode}, {country}"] * 5 + [None, None, ""]
    )


def generate_tables() -> dict[str, list]:
    """Generate rows for all eight input tables, keyed by table name."""
    rng = Random(2)
    coordinates = [_random_coordinates(rng) for _ in range(60)] + [
        (0.0, -0.0),
        (-0.0, 0.0),
        (-90.0, 180.0),
    ]
    coordinates += [(36 + step / 16, -104 - abs(step - 5) / 16) for step in range(12)]
    score_lines = [
        rng.choice(["{},{},{}", " {} ,\t{},{}\r", "{},{},{},en"]).format(
            rng.choice(["0", "0.1", "-0.3", "1.5E-4", "+12"]), *rng.choice(coordinates)
        )
        for _ in range(400)
    ]
    sense_lines = [_random_sense_line(rng) for _ in range(60)] + [
        "a\t1\t1\t0\tgood#1",
        "a\t1\t0\t1\tbad#1",
    ]
    payloads = [_random_payload(rng) for _ in range(200)] + MALFORMED_FEED_LINES
    return {
        "posts": generate_deliveries(),
        "feed_lines": [
            (n, at(rng.choice([0, 420])), line) for n, line in enumerate(payloads)
        ],
        "lexicon_lines": lexicon_lines(*sense_lines, *MALFORMED_LEXICON_LINES)[::-1],
        "score_lines": [
            *(
                (n, at(rng.choice([-481, -480, 4000])), line)
                for n, line in enumerate(score_lines)
            ),
            *(
                (-n, at() + timedelta(days=9), line)
                for n, line in enumerate(MALFORMED_SCORE_LINES, 1)
            ),
        ],
        "geocoder_replies": [
            (n, at(rng.randrange(3)), *rng.choice(coordinates), _random_address(rng))
            for n in range(150)
        ],
        "state_shapes": SHAPES,
        "state_codes": CODES,
        "post_labels": [
            (
                n,
                rng.choice(["negative", "positive", "positive", "Neutral", None]),
                n % 5 == 0,
            )
            for n in range(520)
        ],
    }
