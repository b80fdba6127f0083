"""Small edge-case tables. All names, readings and malformed lines are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan

from swayline.plans.replays import SAMPLE_PIDS
from tests.helpers import EPOCH, START_MS, at

EDGE_CASE_KEYS = (
    "",
    " ",
    "qav4821",
    "QAV4821 ",
    "a/b",
    "../escape",
    "_hidden",
    ".dot",
    "a=b%41+*",
    "\u00c51",
    "A\u030a1",
    'quo"te\\',
    "com,ma",
    "line\nbreak",
    "return\r",
    "#null",
    "long" * 80,
)

EDGE_CASE_TIMES = (
    "1714953628100",
    " 1714953628100 ",
    '"1714953628100"',
    "0000000000000",
    "171495362810",
    "17149536281000",
    "+714953628100",
    "2024-05-06 00:00:28",
    "2024-05-06 00:00:28.1",
    "2024-05-06T00:00:28.100250Z",
    "2024-05-06T05:30:28.100+05:30",
    "2024-05-05 23:30:28-00:30",
    "2024-03-10 02:30:00",
    "1969-12-31 23:59:59.999999",
    "1582-10-10 12:00:00",
    "9999-12-31 23:58:00",
    "2024-05-06 00:00:28.1234567",
    "2024-05-06 00:00:28.",
    "2024-02-30 00:00:00",
    "2024-05-06 24:00:00",
    "2024-05-06 00:00:60",
    "2024-5-6 0:0:28",
    "2024-05-06",
    "\t1714953628100",
    "\ufeff1714953628100",
    "",
)

EDGE_CASE_AXES = (
    *(
        "1",
        "-0.5",
        "+.5",
        "5.",
        "1e-3",
        "1E+2",
        " 0.25 ",
        '"0.25"',
        '" 0.25"',
        "-0",
        "1e-999",
    ),
    *(
        '"0,25"',
        "n/a",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "\u22120.5",
        "\u0661",
        "1d",
        "0x1p3",
    ),
    *("1_0", ".", "1e", "1 2", "\t1", '""', ""),
)


def make_all_tables() -> dict[str, list[tuple]]:
    return {
        "accel_readings": _make_readings(random.Random(1)),
        "activity_labels": _make_labels(),
        "events": _make_events(),
        "landed_files": _make_landed_files(),
        "lineitem": _make_line_items(random.Random(4)),
        "rate_ticks": _make_ticks(random.Random(2)),
        "replay_runs": _make_runs(),
        "sink_files": _make_sink_files(),
        "window_updates": _make_updates(random.Random(3)),
    }


def _make_readings(rng: random.Random) -> list[tuple]:
    def generate_recording(pid, start_ms, count, steps_ms, noise_levels):
        time_ms = start_ms
        for i in range(count):
            time_ms += rng.choice(steps_ms)
            stddev = noise_levels[i * len(noise_levels) // count]
            yield (
                time_ms,
                pid,
                *(rng.gauss(mean, stddev) for mean in (0.1, -0.2, 0.95)),
            )

    rows = []
    for pid_index, pid in enumerate(SAMPLE_PIDS):
        rows += generate_recording(
            pid, START_MS, 1040 - 130 * pid_index, [500], [0.004, 0.004, 0.3, 1.4]
        )
    before_midnight = START_MS + 22 * 3600_000 - 60_000
    steps_ms = [0, 1, 999, 4999, 5000, 6000, 30_000, 30_001]
    for pid in (*EDGE_CASE_KEYS, None):
        rows += generate_recording(
            pid, rng.choice([before_midnight, -70_000]), 30, steps_ms, [0.2, 2]
        )
    for pid in (*SAMPLE_PIDS[:2], "only bad rows"):
        rows += [
            (START_MS + 7, pid, invalid_x, 1.0, 1.0)
            for invalid_x in (None, nan, inf, -inf)
        ]
        rows += [(None, pid, 0.0, 0.0, 1.0)] * 2
    rows += [
        (0, SAMPLE_PIDS[0], 0.0, -0.0, 0.0),
        (-1, SAMPLE_PIDS[0], 1e-300, 5e-324, 4.0),
    ]
    rows += [
        (253_402_300_000_000, SAMPLE_PIDS[1], 0.0, 3.0, 0.0),
        (START_MS, "spike", 1e6, 0.0, 0.0),
    ]
    rows += [(START_MS + 100 * i, "stuck", 0.1, 0.2, 0.3) for i in range(40)]
    rows += [(START_MS + 1000, SAMPLE_PIDS[0], 2.0, 2.0, 2.0)] * 150
    rng.shuffle(rows)

    row_nos = [
        -(2**63),
        2**63 - 1,
        2**41,
        *rng.sample(range(-200_000, 200_000), len(rows) - 3),
    ]
    return [(row_no, *row) for row_no, row in zip(row_nos, rows)]


def _make_labels() -> list[tuple]:
    entries = [(pid, START_MS, START_MS + 120_000, "rest") for pid in SAMPLE_PIDS]
    entries += [(pid, START_MS + 60_001, 2**63 - 1, "walk") for pid in SAMPLE_PIDS[1:]]
    entries += [
        (SAMPLE_PIDS[0], -(2**63), START_MS + 179_999, "run"),
        (SAMPLE_PIDS[0], START_MS + 900_000, START_MS, "ride"),
        (SAMPLE_PIDS[0], START_MS, None, "ride"),
        (SAMPLE_PIDS[0], START_MS, START_MS + 900_000, None),
        (None, START_MS, START_MS + 900_000, "ride"),
    ]
    return [(label_id, *entry) for label_id, entry in enumerate(entries, start=-3)]


def _make_events() -> list[tuple]:
    return [
        *[(2**63 - 1, at(0), 2**63 - 1, "view", 1.5)] * 3,
        (1, at(29.999999), None, None, None),
        (2, at(30), None, "", nan),
        (3, at(31), None, "", 1.0),
        (4, at(7200), -5, "View", None),
        (5, None, 1, "view", 2.0),
        (6, EPOCH - timedelta(seconds=31), 1, "view", inf),
    ]


def _make_landed_files() -> list[tuple]:
    def make_correction(x):
        return f"{START_MS + 1000},{SAMPLE_PIDS[0]},{x},0,0"

    edge_case_lines = [
        "time,pid,x,y,z",
        "",
        "   ",
        "\t",
        ",,,,",
        "time,pid,x,y,z ",
        "1714953628100,P,1,2",
        "1714953628100,P,1,2,2,",
        "1714953628100,,1,2,2",
        '1714953628100,"",1,2,2',
        '1714953628100," a ""b"", c ",1,2,2',
        '1714953628100,a"b\\,1,2,2',
        "1714953628100,a\rb,1,2,2",
        '1714953628100,P,1,"0,2',
        "#1714953628100,#,1,2,2",
        '"junk"' + ",x" * 25_000,
        "1714953628100," + "y" * 100_000,
    ]
    files = [
        ("P", 1, at(0), "\n".join(f"{time},P,1,2,2" for time in EDGE_CASE_TIMES)),
        (
            "P",
            4,
            at(1),
            "".join(f"1714953628100, p ,0,0,{axis}\r\n" for axis in EDGE_CASE_AXES),
        ),
        ("P", 2, at(2), "\n".join(edge_case_lines)),
        ("P", 2, at(1), "\r\n".join(edge_case_lines) + "\r\n"),
        ("P", 4, at(3), None),
        ("P", 2**31 - 1, at(9), "\ufeff1714953628100,P,1,2,2"),
        (SAMPLE_PIDS[0], 1, at(5), f"{make_correction(1)}\n{make_correction(2)}"),
        (SAMPLE_PIDS[0], 1, at(5), f"{make_correction(4)}\n{make_correction(3)}"),
        (SAMPLE_PIDS[0], 1, at(4), make_correction(5)),
        ("none", -(2**31), EPOCH - timedelta(days=1), ""),
        ("none", 0, at(0), "\n\n"),
    ]
    files += [(key, 3, at(6), "1714953628100,K,0,0,1\n") for key in EDGE_CASE_KEYS]
    return [(file_id, *file) for file_id, file in enumerate(files, start=-2)]


def _make_line_items(rng: random.Random) -> list[tuple]:
    numbers = (None, nan, inf, -inf, 5e-324, 0.1 + 0.2, -1e22)
    timestamps = (
        None,
        at(0.000001),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime.max,
    )
    rows = [
        (
            rng.choice([-(2**63), 0, 7]),
            rng.choice([None, 1]),
            rng.randrange(2**62),
            rng.choice([None, 2**31 - 1]),
            *rng.choices(numbers, k=4),
            flag,
            rng.choice((None, *EDGE_CASE_KEYS, "a\r\nb")),
            rng.choice(timestamps),
        )
        for flag, count in (
            ("A", 1010),
            ("N", 1600),
            ("R", 990),
            ("a", 600),
            ("A ", 9),
            (None, 9),
        )
        for _ in range(count)
    ]
    return rows + rows[::50]


def _make_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    for i, delivery_no in enumerate([-4, 0, 2, 10, 2**31 - 1]):
        for _ in range(60):
            offset_s = 35 * i - rng.choice([0, 1, 5, 15, 30, 45, 70, 110])
            value = rng.choice([None, rng.randrange(-9, 40), 2**16, 2**16 - 3, 2**45])
            rows.append(
                (rng.choice([-1, 7, 7, 2**40]), at(offset_s), value, delivery_no)
            )
    rows += rows[:40:3] + [
        (source, ts, value, 10) for source, ts, value, _ in rows[:40:2]
    ]
    rows += [(7, None, 50, 3), (8, None, None, 3), (9, at(-300), None, 0)]
    rows += [
        (9, EPOCH - timedelta(seconds=45.5), 1, delivery_no)
        for delivery_no in (-4, 0, 2)
    ]
    return rows + [(9, at(29.999999), 3, 2), (9, at(154.999999), 4, 2**31 - 1)]


def _make_runs() -> list[tuple]:
    first_pid, second_pid = SAMPLE_PIDS[:2]
    run_configs = [
        ([first_pid, second_pid, first_pid, None], None, None, None),
        ([first_pid], 7, 3, 2**31 - 1),
        ([first_pid], 1, 2**31 - 1, 0),
        (list(EDGE_CASE_KEYS), 4, None, -5),
        ([first_pid, "unknown"], 1, None, 1),
        *((pids, 10, None, 1) for pids in (None, [], [None])),
        *(([second_pid], batch_size, None, 1) for batch_size in (0, -3, 2**31 - 1)),
        *(([second_pid], 10, max_batches, 1) for max_batches in (0, -1)),
        *[([second_pid], 3, 2, 1)] * 70,
    ]
    work_dirs = ("same", "same", "", "../up/")
    return [(n - 2, work_dirs[n % 4], *config) for n, config in enumerate(run_configs)]


def _make_sink_files() -> list[tuple]:
    body = 't1,P,1.0\nt1,P,1.0\r\n\n  \n,,\nt2\n t3 , p ,\n"t,4","a""b",2,extra\n\t\n#,\\,x\r\r\n'
    paths = (
        "part-0.csv",
        "part-0.csv",
        "part-.csv",
        "Part-1.csv",
        "part-1.CSV",
        ".part-0.csv.crc",
    )
    files = [
        ("run", path, body) for path in (*paths, "merged/part-0.csv", "part-a/b.csv")
    ]
    files += [("nothing", "part-0.csv", None), ("nothing", "part-1.csv", "")]
    files += [
        ("marked", "part-0.csv", "\ufefft,P,1"),
        ("zero", "part-0.csv", "\0t,P,1"),
    ]
    files += [(key, "part-0.csv", f"t,P,{i}") for i, key in enumerate(EDGE_CASE_KEYS)]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _make_updates(rng: random.Random) -> list[tuple]:
    def make_window(start, length_s=30):
        return {"start_ts": start, "end_ts": start + timedelta(seconds=length_s)}

    windows = [
        make_window(at(s)) for s in (-7230, -30, 0, 0.000001, 15, 30, 3570, 3600)
    ]
    windows += [
        make_window(datetime(1500, 3, 1)),
        make_window(EPOCH - timedelta(minutes=1)),
    ]
    windows += [make_window(at(0), 60), None]
    windows += [
        {"start_ts": None, "end_ts": at(30)},
        {"start_ts": at(0), "end_ts": None},
    ]
    query_names = ("sums",) * 20 + EDGE_CASE_KEYS
    sums = (None, -4, 2**53 + 1)
    return [
        (update_id, rng.choice(query_names), rng.choice(windows), rng.choice(sums))
        for update_id in rng.sample(range(-5000, 5000), 300)
    ]
