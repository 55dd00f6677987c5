"""Small edge-case tables for tests. All rows, including the malformed ones, are synthetic."""

import random
from math import inf, nan

from tests.support import make_connection_row, make_connection_line, make_line_rows, utc

_rng = random.Random(7)

LONG_LINE = " ".join(f"w{i % 40}" for i in range(900))

PROSE = (
    [
        "\ufeffWhen the Lord's lord_2! said: caf\u00e9, cafe\u0301, CAF\u00c9",
        "",
        "   ",
        "the\u00a0the-the \U0001f600 the\tWORLD",
        'a "quoted", line\\ with \x00 and \x85 and \u2028 inside',
        "\U00020000 \uff21 \u00bd \u0663 007 _",
        "",
    ],
    ["", "...", "\ufeff"],
    ["\ufeff\ufefftwice marked", "same line", "same line", LONG_LINE],
)

INTEGERS = (
    [
        "\ufeff12",
        "0",
        "-0",
        "+7",
        "007",
        "-3",
        " \t42\t ",
        "9" * 120,
        "-000" + "8" * 40,
        "4",
        "4",
    ],
    [
        "",
        " ",
        "12.0",
        "1e2",
        "n/a",
        "-",
        "+-1",
        "1 2",
        "\u0663",
        "5\x0b",
        "6\x85",
        "\u00a08",
    ],
)

SALARIES = (
    ["Sales 100", "sales 200", "Sales 100", " 5", "QA +0750 x y", "QA -50 ", "a\tb 9"],
    ["Big 999999999999999999"] * 12 + ["Odd 1", "Odd 2", "Odd 9", "Even 1", "Even 2"],
    ["B\u00fcro 1", "X " + "1" * 19],
    ["", "Sales", "Sales  5", "Sales\t5", "Sales 41,500", "Sales 10.50", "New York 5"],
)

POINT_LINES = (
    [f"{_rng.gauss(c, 6):.4f},{_rng.gauss(90 - c, 6):.4f}" for c in (15, 45, 80) * 30],
    [
        "5.,.5",
        " 1e1 ,\t+2E-1\t",
        "3,4,extra",
        "0,0",
        "0,0",
        "-0,0",
        "1e-999,7",
        "-400,250",
    ],
    ["", "x,y", "7", "1;2", "NaN,1", "1,Infinity", "1e999,1", "1,", ".,1"],
    ["1d,2", "0x1p3,1", "1_0,1"],
)

OVERFLOW_RATING_LINE = "9" * 19 + ",3,1"

RATING_LINES = (
    [
        "movieId,rating,userId",
        "1,5,10",
        "001,4,010",
        "1,5,10",
        "2,1,999999999999999999",
        "77,3,1",
    ],
    [
        "movieId,rating,userId",
        "1,2,10",
        "3,3,3",
        "movieId,rating,userId",
        "4,5,500",
        "888,4,501",
    ],
    [
        "",
        "1,0,1",
        "1,10,1",
        "1,3.5,1",
        "NA,3,1",
        "1,3",
        "1,3,1,1",
        " 1,3,1",
        "-1,3,1",
        OVERFLOW_RATING_LINE,
    ],
    [
        f"{_rng.randrange(20)},{_rng.randint(1, 5)},{_rng.randrange(8, 14)}"
        for _ in range(90)
    ],
)

CONNECTION_LINES = (
    [
        make_connection_line()[:-9],
        make_connection_line() + ",",
        "",
        make_connection_line() * 2,
        "," * 41,
    ],
    [
        *[make_connection_line(label="flood.", dst_bytes=0)] * 9,
        *(
            make_connection_line(label=label)
            for label in ("normal", "Normal.", "normal. ", "")
        ),
        *(
            make_connection_line(src_bytes=n)
            for n in ("?", "", "1.5", " 1", "+07", -(2**31), 2**31)
        ),
        *(
            make_connection_line(dst_bytes=n, flag="sf", service='"a')
            for n in range(400, 900, 50)
        ),
    ],
)

RATINGS = [
    (1, 5, 1, None),
    (1, 2, 1, utc(1)),
    (1, 4, 1, utc(1)),
    (2, 3, 1, utc(2)),
    (2, 1, 1, utc(1)),
    (2, 5, 2**40, None),
    (-7, 5, -(2**62), utc(3)),
    (None, 3, 1, utc(1)),
    (1, None, 2, utc(1)),
    (1, 3, None, utc(1)),
    *((3, rating, 3, utc(9)) for rating in (-1, 0, 10)),
    # User 0 has rated every movie, and user 1 nearly every movie.
    *((movie, _rng.randint(1, 5), 0, utc(1)) for movie in range(90) for _ in range(7)),
    *((movie, _rng.randint(1, 5), 1, utc(2)) for movie in range(4, 90) if movie % 9),
    *(
        (
            movie,
            _rng.randint(1, 5),
            user,
            utc(1).replace(year=_rng.choice([2024, 2025])),
        )
        for movie in range(90)
        for user in _rng.sample(range(2, 30), 4)
    ),
]

POINTS = [
    *((1, _rng.gauss(c, 5), _rng.gauss(c, 9)) for c in (15, 45, 80) * 40),
    *((2, _rng.uniform(0, 100), _rng.uniform(0, 100)) for _ in range(70)),
    (3, 40.0, 40.0),
    (3, 40.0, 40.0),
    (4, 40.0, 20.0),
    (None, -900.0, 5e-324),
    *(
        (5, x, y)
        for x, y in [(None, 1.0), (1.0, None), (nan, 1.0), (1.0, inf), (-inf, nan)]
    ),
]

START_CENTROIDS = [
    *(
        (f"k{k}", cluster_id, _rng.uniform(0, 100), _rng.uniform(0, 100))
        for k in range(2, 11)
        for cluster_id in range(3 * k, 0, -3)
    ),
    *(
        ("grid", i, x, y)
        for i, (x, y) in enumerate([(20, 20), (60, 20), (20, 60), (60, 60)])
    ),
    *(("twin", i, x, 30) for i, x in enumerate([30, 30, 70])),
    ("single", 2**40, 1, 1),
]

CONNECTIONS = [
    *[make_connection_row(1, label="flood.", dst_bytes=0)] * 3,
    make_connection_row(2, label=None, service=None, logged_at=utc(1, 0, 5)),
    make_connection_row(3, label="normal", service="", logged_at=utc(1, 0, 10, 1)),
    make_connection_row(4, label="probe.", flag=None, logged_at=None, dst_bytes=None),
    make_connection_row(
        5, label="probe.", sensor_id=None, serror_rate=nan, duration=-1
    ),
    make_connection_row(6, src_bytes=2**40, rerror_rate=inf, arrived_at=utc(1, 1)),
    make_connection_row(
        7, serror_rate=-0.0, arrived_at=utc(1, 1, 0, 1), protocol_type=None
    ),
    make_connection_row(8, logged_at=utc(2, 23, 59, 59), arrived_at=utc(2), hot=None),
    make_connection_row(
        9, label="old.", logged_at=utc(1, 23).replace(year=1969), arrived_at=utc(9)
    ),
    *(
        make_connection_row(
            conn_id,
            sensor_id=conn_id % 3,
            logged_at=utc(3, _rng.randrange(3), _rng.randrange(60)),
            arrived_at=utc(3 + conn_id % 5, 20),
            dst_bytes=_rng.randrange(9) * 100 + conn_id % 2 * 700,
            label="normal." if conn_id % 2 else "flood.",
        )
        for conn_id in range(10, 130)
    ),
]

TABLES = {
    "prose_lines": make_line_rows(*PROSE),
    "integer_lines": make_line_rows(*INTEGERS),
    "salary_lines": make_line_rows(*SALARIES),
    "point_lines": make_line_rows(*POINT_LINES),
    "rating_lines": make_line_rows(*RATING_LINES),
    "connection_lines": make_line_rows(*CONNECTION_LINES),
    "ratings": [(i, *rating) for i, rating in enumerate(RATINGS)],
    "points": [(i, *point, utc(1 + i % 9, i % 24)) for i, point in enumerate(POINTS)],
    "connections": CONNECTIONS,
    "start_centroids": START_CENTROIDS,
    "watch_words": [
        *(
            ("a", word)
            for word in ("the", "the", "The", None, "", " the", "same line", "w.", "w1")
        ),
        *(("b", word) for word in ("the", "same", "unseen")),
    ],
    "documents": [
        (1, "b a\nb", "en"),
        (2, "b a\nb", "en"),
        (3, None, "de"),
        (4, "x", None),
        (5, LONG_LINE, ""),
    ],
    "embeddings": [
        *enumerate([None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]),
        *((i, [_rng.gauss(i % 3 * 9, 1), _rng.gauss(0, 1)]) for i in range(40, 6, -1)),
    ],
}
