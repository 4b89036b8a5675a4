"""Small input tables covering the data quality issues found in real feeds.

All figures, misspelt names and malformed files are synthetic test data.
"""

from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from random import Random

from casecurve.columns import COUNT_COLUMNS, SOURCE_KEY
from tests.support import day, make_report

LONG_NAME = "Upper " * 30 + "Vale"

# This local time falls in the DST gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)

# Date ranges around each date that a job treats as a special case.
DATES = [
    start + timedelta(offset)
    for start, n_days in (
        (date(2020, 3, 28), 45),
        (date(2020, 6, 27), 8),
        (date(2020, 7, 29), 5),
        (date(2020, 9, 24), 10),
        (date(2020, 12, 29), 6),
        (date(2021, 3, 13), 2),
        (date(2021, 3, 30), 11),
    )
    for offset in range(n_days)
]

INVALID_DATES = [
    ("2020", "02", "30"),
    ("2020", "13", "01"),
    ("2020", "04", "31"),
    ("2020", "04", "0"),
    ("2020", "004", "1"),
    ("2020", " 4", "1"),
    ("2020", "+4", "1"),
    ("2020", "Apr", "1"),
    ("2020", "4", ""),
    ("20", "4", "1"),
    ("n/a", "4", "1"),
]

# State, name in reports, name in the census, population.
COUNTIES = [
    ("Virginia", "Fairfax", "Fairfax County", 1_100_000),
    ("Virginia", "Fairfax", "Fairfax city", 24_000),
    ("Virginia", "Loudoun", "Loudoun County", 400_000),
    ("Virginia", "Alexandria", "ALEXANDRIA city", 16_000),
    ("Virginia", "Arlington", "Arlington County", 0),
    ("Virginia", "Montgomery", "Montgomery County", 9_000),
    ("Maryland", "Montgomery", "Montgomery County", 20_000),
    ("Maryland", "Prince George's", "Prince George's County", 7_001),
    ("District of Columbia", "District of Columbia", "District of Columbia", 12_000),
    ("Ørland", "Doña Éva", "DOÑA ÉVA Parish", 5_003),
    ("Ørland", LONG_NAME, f"{LONG_NAME} Borough", 3_000),
    ("Ørland", "Uncounted", "Uncounted County", None),
    ("Ørland", "Overdrawn", "Overdrawn County", -700),
    ("Ørland", "Hermit", "Hermit 100% County", 1),
]

UNLABELLED_PLACES = [
    *(
        ("US", "Virginia", name)
        for name in ("Fairfax City", "fairfax ", "Fairfx", "Unassigned", "", " ", None)
    ),
    ("US", "Ørland", "Don\N{COMBINING TILDE}a Éva"),
    ("US", None, "Fairfax"),
    ("us", "Virginia", "Fairfax"),
    (None, None, None),
    (" ", None, None),
    ("Faraway", None, None),
    ("Faraway", "", None),
    ("Faraway", "Virginia", "Fairfax"),
]


def build_edge_case_tables() -> dict[str, list]:
    """Return deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    places = [
        *dict.fromkeys(("US", state, name) for state, name, _, _ in COUNTIES),
        *UNLABELLED_PLACES,
    ]
    sources = [(*place, None) for place in places]
    # Simulate data skew: one county has enough reporting sites to account for over a third of all rows.
    sources += [
        ("US", "Virginia", "Fairfax", site)
        for site in ("", *(f"Clinic {i}" for i in range(14)))
    ]
    reports = [
        row
        for source in sources
        for row in _generate_source_reports(
            dict(zip(SOURCE_KEY, source, strict=True)), rng
        )
    ]
    reports += [
        make_report(day(0), 5, year=year, month=month, day=day_str)
        for year, month, day_str in INVALID_DATES
    ]
    reports += [
        make_report(
            date(2021, 3, 13),
            1,
            last_update=DST_GAP_TIMESTAMP,
            notes='two\nlines, "quoted"',
        )
    ] * 3
    reports += [make_report(day(9), 20_000, "Hermit", province_state="Ørland")]
    rng.shuffle(reports)
    return {
        "daily_reports": reports,
        "county_population": _build_census(),
        "county_labels": _build_labels(),
        "area_rules": _build_rules(),
        "county_merges": _build_merges(),
        "county_borders": _build_borders(),
        "report_revisions": _generate_revisions(sources, rng),
        "report_files": _build_report_files(),
        "job_runs": _generate_runs(rng),
    }


def _generate_source_reports(source: dict, rng: Random) -> Iterator[dict]:
    total = rng.randrange(300)
    plateau_start = rng.randrange(len(DATES))
    for index, reported_on in enumerate(
        DATES[rng.choice([0, 0, 9]) : rng.choice([None, None, -20])]
    ):
        if not plateau_start <= index < plateau_start + 12:
            total += rng.randrange(-10, 70)
        row = make_report(
            reported_on,
            total,
            deaths=total // 30,
            recovered=rng.choice([None, 0, total // 2]),
            **source,
        )
        anomalies = [
            {"month": str(reported_on.month), "day": str(reported_on.day)},
            {"confirmed": None},
            {"confirmed": -total},
            {"confirmed": total * 10},
            dict.fromkeys(COUNT_COLUMNS),
            {"last_update": None},
            {"last_update": row["last_update"] - timedelta(3)},
            *(
                {
                    "last_update": datetime.combine(
                        reported_on + timedelta(delay), time()
                    )
                }
                for delay in (1, 2, 5, 60, 340)
            ),
        ]
        for _ in range(rng.choices([0, 1, 2], [6, 90, 4])[0]):
            yield row | (rng.choice(anomalies) if rng.random() < 0.2 else {})


def _build_census() -> list[tuple]:
    return [
        *(
            (name, state, 50, population, population)
            for state, _, name, population in COUNTIES
        ),
        ("District of Columbia", "District of Columbia", 40, 12_000, 12_000),
        ("Loudoun County", "Virginia", 50, 400_000, 400_000),
        ("Virginia", "Virginia", 40, None, 8_000_000),
        (" Fairfax County", "Virginia", 50, 5, 5),
        ("Arlington County", "Texas", 50, 9, 9),
        ("Silent County", "Ørland", 50, 77, 77),
        (None, "Virginia", 50, 1, 1),
        ("Fairfax County", None, 50, 2, 2),
        (None, None, 50, None, None),
    ]


def _build_labels() -> list[tuple]:
    labels = [(name, state, label) for state, label, name, _ in COUNTIES]
    return [
        *labels,
        *labels[:3],
        ("Silent County", "Ørland", "Silent"),
        ("Ghost County", "Virginia", "Fairfux"),
    ]


def _build_rules() -> list[tuple]:
    fragments_by_area_state = {
        ("dmv", "Virginia"): [
            "fairfax",
            "fairfax",
            "fair",
            "loudoun",
            "alexandria",
            "arlington",
        ],
        ("dmv", "Maryland"): ["montgomery", "george's"],
        ("dmv", "District of Columbia"): ["district"],
        ("cities", "Virginia"): [" city", "Fairfax", "f_irfax", "f.irfax"],
        ("north", "Ørland"): ["doña éva", "upper ", "%"],
        ("everything", "Ørland"): [""],
        ("nothing", "Nowhere"): ["county"],
    }
    return [
        (area, state, fragment)
        for (area, state), fragments in fragments_by_area_state.items()
        for fragment in fragments
    ]


def _build_merges() -> list[tuple]:
    chains = {
        "Virginia": ["Fairfx", "fairfax ", "Fairfax City", "Fairfax", "Fairfax"],
        "Maryland": ["Montgomery", "Prince George's", "Fairfax City"],
        "Ørland": ["Hermit", "Doña Éva", LONG_NAME, "Doña Éva"],
    }
    merges = [
        (name, state, target)
        for state, chain in chains.items()
        for name, target in pairwise(chain)
    ]
    return [*merges, merges[0], ("Silent", "Ørland", "Uncounted")]


def _build_borders() -> list[tuple]:
    counties = list(dict.fromkeys((name, state) for state, name, _, _ in COUNTIES))
    edges = [
        *pairwise(counties),
        *pairwise(counties[::-2]),
        (counties[1], counties[0]),
        (counties[0], counties[1]),
    ]
    isolated_county = ("Isle", "Ørland")
    distant_counties = [(f"Far {i}", "Texas") for i in range(3)]
    edges += [
        (isolated_county, isolated_county),
        (counties[2], counties[2]),
        *pairwise([counties[3], *distant_counties]),
    ]
    return [(*county, *neighbor) for county, neighbor in edges]


def _generate_revisions(sources: list[tuple], rng: Random) -> list[dict]:
    revisions = [
        {
            "revision_id": revision_id,
            "report_date": rng.choice([*DATES[2:7], date(2020, 11, 11)]),
            **dict(zip(SOURCE_KEY, rng.choice(sources), strict=True)),
            "withdrawn": rng.random() < 0.3,
            **{column: rng.choice([None, -4, 50, 900]) for column in COUNT_COLUMNS},
            "revised_at": rng.choice(
                [datetime(2020, 3, 1), datetime(2020, 9, 1), DST_GAP_TIMESTAMP]
            ),
        }
        for revision_id in rng.sample(range(1_000), 250)
    ]
    return revisions + revisions[:20]


def _build_report_files() -> list[tuple]:
    header = "Admin2,Province/State,Country_Region,Confirmed,Deaths"
    lines = [
        "Fairfax,Virginia,US,10,1",
        "Fairfax,Virginia,US,10,1",
        "",
        '"Prince ""G"", Jr.", Maryland ,US,-3,""',
        ",,,,",
        f'Doña Éva,Ørland,US,"007",{"9" * 18}',
        f'"{"x," * 20_000}",Virginia,US,1,1',
        *(
            f"Fairfax,Virginia,US,{count},0"
            for count in ("n/a", "12.5", '"1,204"', "+1", " 1", "٣", "-", "9" * 19)
        ),
        "Fairfax,Virginia,US,1,204,0",
        "Fairfax,Virginia",
        " ",
        '"Fairfax,Virginia,US,1,0',
        '"Fair"fax,Virginia,US,1,0',
        'Fair"fax,Virginia,US,1,0',
    ]
    files = [
        ("feed_1/04-12-2021.csv", 1, "\n".join([header, *lines])),
        (
            "feed_2/04-12-2021.csv",
            1,
            '\N{BYTE ORDER MARK}"SITE",confirmed,Confirmed,Key\r\nA\rB,1,x,"a, b"\r\n\r\n',
        ),
        ("feed_1/04-13-2021.csv", 3, f"{header}\nLoudoun,Virginia,US,1,0\n"),
        ("feed_1/04-13-2021.csv", 3, f"{header}\nLoudoun,Virginia,US,2,0\n"),
        ("feed_1/04-13-2021.csv", 2, f"{header}\nLoudoun,Virginia,US,3,0\n"),
        ("feed_1/04-14-2021.csv", 1, f"{header}\nLoudoun,Virginia,US,4,0\n"),
        ("feed_1/04-14-2021.csv", 2, None),
        ("feed_1/04-15-2021.csv", 1, ""),
        ("feed_3/04-16-2021.csv", 1, header),
        ("feed_2/02-30-2021.csv", 1, f"{header}\nLoudoun,Virginia,US,5,0\n"),
        ("feed_2/4-17-2021.csv", 1, f"{header}\nLoudoun,Virginia,US,6,0\n"),
        ("04-18-2021.csv.bak", 1, f"{header}\nLoudoun,Virginia,US,7,0\n"),
    ]
    return [
        (file_id, name, datetime(2021, 5, received_day), content)
        for file_id, (name, received_day, content) in enumerate(files)
    ]


def _generate_runs(rng: Random) -> list[tuple]:
    areas = ["dmv", "dmv", "DMV", "north"]
    runs = [
        (
            rng.choice(areas),
            DST_GAP_TIMESTAMP + timedelta(seconds=20 * rng.randrange(9)),
            saved,
        )
        for saved in rng.choices([True, False, None], k=40)
    ]
    runs += [
        ("never", datetime(2021, 4, 1), None),
        ("never", datetime(2020, 4, 1), False),
    ]
    runs += [("once", datetime(2020, 12, 31, 23, 59, 59, 999_999), True)]
    return [(run_id, *run, None) for run_id, run in enumerate(runs)]
