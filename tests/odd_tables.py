"""Small test tables covering many edge cases. All values, valid or malformed, are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import (
    LATITUDE,
    LONGITUDE,
    make_business,
    check,
    make_closure,
    make_county_month,
    incident,
    make_listing_file,
    make_metro_month,
    make_page_fetch,
    make_permit,
    point,
    request,
    make_topic_rule,
    wording,
)

EDGE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 30, 0, 500000),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 2, 29, 0, 0, 0, 1),
    datetime(2024, 12, 31, 12),
    datetime(2025, 3, 9, 1, 45),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 15),
    datetime(2025, 10, 31, 23, 59, 59),
    datetime(2025, 11, 1, 23, 59, 59),
    datetime(2025, 11, 2),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 11, 3, 3),
    datetime(2025, 11, 9, 23, 59, 59, 999999),
]
SERVICES = [
    None,
    "",
    "Graffiti",
    "Graffiti Public",
    "graffiti",
    "Encampments",
    "Noise",
    "a\\b",
]
CODES = [
    None,
    "",
    "Not Available",
    "abandoned_vehicle",
    "x abandoned\nvehicle",
    "éTÉ_loud ",
]
ADDRESSES = [
    None,
    "",
    " , Town",
    "9 MAIN ST., TOWN",
    "\t9 main st.\xa0",
    "100 STOCKTON ST ST",
    "5 3RD AVENUE, A, B",
    "1 o'peña Dr2 HWY-1",
    'say "st", then\r\nleave',
]
AREAS = [None, "", " ", "Mission", " MISSION\t", "Peña/o'hara", "茶屋a"]
COSTS = [
    None,
    "",
    ".",
    ".5",
    "2.5",
    "3.5",
    "750.",
    "1234567.5",
    "0",
    "-5",
    "1e3",
    "1.2.3",
    "9\n",
]
MEASURES = [
    None,
    "",
    "N/A",
    "NaN",
    "5d",
    "1e999",
    "-3",
    "0",
    "500",
    " 500\xa0",
    "4.5e+05",
    "+.5",
]
CITIES = [
    None,
    "",
    "San Francisco",
    "SF",
    "sf",
    " San Francisco",
    "Sán Francisc😀",
    "Oakland",
]
RELEASES = [date(2025, 9, 4), date(2025, 10, 2), date(2025, 11, 6)]
MONTHS = [
    f"{year}{month:02d}" for year in range(2018, 2022) for month in range(1, 13)
] + ["202601"]
BAD_MONTHS = ["202013", "202000", "2020-01", "202001 ", "20201", "202001\n"]

RULES = [
    make_topic_rule("graffiti", "Graffiti%", is_pattern=True),
    make_topic_rule("graffiti", "Graffiti"),
    make_topic_rule("graffiti", "graffiti", in_trend=False),
    make_topic_rule("encampments", "Encampments"),
    make_topic_rule(
        "abandoned_vehicles", subcategory="%abandoned_vehicle%", is_pattern=True
    ),
    make_topic_rule("noise", "Noise", agency="Police", details="", in_trend=False),
    make_topic_rule("odd/name: 100% {é}", "a\\_", is_pattern=True),
    make_topic_rule("everything"),
    make_topic_rule("literal_percent", "Graffiti%"),
    make_topic_rule("violent_crime", "Robbery", "incidents", agency="ignored"),
    make_topic_rule("firearms", None, "incidents", subcategory="%Gun", is_pattern=True),
    make_topic_rule("graffiti", "Vandalism", "incidents", in_trend=False),
    make_topic_rule("wildfire", "Wildland Fire", "incidents"),
    make_topic_rule("elsewhere", "Graffiti", "other_table"),
]

TEXTS = [
    wording(
        "map",
        "graffiti",
        '"{count}" & {count} on {date}, é {dates} {other}',
        "{status:odd}",
    ),
    wording("map", "graffiti", "A later row for the same product"),
    wording("map", "everything", ""),
    wording("map", "firearms", None, "{incident_address:upper}", "incidents"),
    wording("map", "permits_issued", "{date}:\n{count}", dataset="permits"),
    wording("map", "business_activity", "{count} opened", dataset="businesses"),
    wording("chart", "graffiti", "Stays as it is: {count}"),
    wording("chart", "median_price", "By county", dataset="county_panel"),
    wording("poster", "encampments", "Neither a map nor a chart"),
]


class EdgeCaseGenerator(Random):
    def time(self):
        """Return a random timestamp, usually a quarter hour on one evening so events cluster."""
        draw = self.random()
        if draw < 0.55:
            return datetime(2025, 11, 9, 15) + timedelta(
                minutes=15 * self.randrange(36)
            )
        if draw < 0.75:
            return self.choice(EDGE_TIMES)
        return datetime(2025, 11, 9) - timedelta(
            hours=12 * int(self.expovariate(1 / 500))
        )

    def place(self):
        """Return a random (latitude, longitude) pair, usually within the same few city blocks."""
        draw = self.random()
        if draw < 0.3:
            return LATITUDE, LONGITUDE
        if draw < 0.85:
            stddev = self.choice([0.001, 0.001, 0.006])
            return self.gauss(LATITUDE, stddev), self.gauss(LONGITUDE, stddev)
        return self.choice(
            [
                (None, LONGITUDE),
                (LATITUDE, math.nan),
                (math.inf, LONGITUDE),
                (0.0, 0.0),
                (LONGITUDE, LATITUDE),
                (37.71, -122.51),
                (37.84, -122.36),
            ]
        )

    def location(self):
        latitude, longitude = self.place()
        malformed = [
            None,
            point(),
            point(longitude),
            {"type": None, "coordinates": None},
        ]
        well_formed = [point(longitude, latitude)] * 8 + [point(longitude, latitude, 5)]
        return self.choice(malformed + well_formed)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _generate_requests(rng):
    rows = []
    for i in range(-5, 300):
        requested_at, (latitude, longitude) = rng.time(), rng.place()
        for days_ago in rng.sample(range(0, 600, 15), rng.choice([1, 1, 2, 5])):
            requested_at = rng.time() if rng.random() < 0.3 else requested_at
            latitude, longitude = (
                rng.place() if rng.random() < 0.2 else (latitude, longitude)
            )
            version = request(
                requested_at,
                rng.choice(SERVICES + ["Graffiti"] * 4),
                id=i * 5000,
                loaded=datetime(2025, 11, 10, 2) - timedelta(days=days_ago),
                status_description=rng.choice([None, "Open", "Open", "open", "Closed"]),
                service_subtype=rng.choice(CODES),
                service_details=rng.choice(CODES),
                agency_responsible=rng.choice([None, "Police"]),
                source=rng.choice([None, "", "Web"]),
                address=rng.choice(ADDRESSES + [f"{rng.randrange(15)} Elm Ct"] * 4),
                neighborhoods_sffind_boundaries=rng.choice(AREAS),
                lat=latitude,
                long=longitude,
            )
            rows.append(version)
    return rng.with_repeats(rows)


def _generate_incident(rng):
    latitude, longitude = rng.place()
    row = incident(
        rng.time(),
        rng.choice([None, "", "Robbery", "Robbery", "Vandalism"]),
        incident_id=rng.choice([None, rng.randrange(200)]),
        incident_number=rng.choice([None, 7, rng.randrange(50)]),
        incident_subcategory=rng.choice([None, "", "Assault - Gun"]),
        report_datetime=rng.time(),
        filed_online=rng.choice([None, "true", "TRUE"]),
        resolution=rng.choice([None, "", "Arrest"]),
        intersection=rng.choice(
            [None, "", "3RD ST \\ PEÑA AV ", f"{rng.randrange(9)} ST"]
        ),
        analysis_neighborhood=rng.choice(AREAS),
        latitude=latitude,
        longitude=longitude,
    )
    return row | {"incident_date": rng.time()} if rng.random() < 0.2 else row


def _generate_permit(rng):
    return make_permit(
        rng.time(),
        rng.time(),
        permit_number=rng.choice([None, "", str(rng.randrange(40))]),
        permit_type_definition=rng.choice([None, "Unknown", "otc <alterations>"]),
        description=rng.choice([None, "", 'two "lines",\nwith \\ ']),
        status=rng.choice([None, "issued"]),
        estimated_cost=rng.choice(COSTS),
        street_number=rng.choice([None, "", "12", "Not Available"]),
        street_name=rng.choice([None, "Oak", "Not Available"]),
        street_suffix=rng.choice([None, "St"]),
        neighborhoods_analysis_boundaries=rng.choice(AREAS),
        location=rng.location(),
    )


def _generate_business(rng):
    future_times = [
        datetime(2099, 1, 1),
        datetime(2025, 11, 10, 23),
        datetime(2025, 11, 11),
    ]
    return make_business(
        rng.choice([rng.time()] * 9 + future_times),
        city=rng.choice(CITIES + ["SF"] * 4),
        dba_start_date=rng.choice([rng.time()] * 9 + future_times),
        certificate_number=rng.choice(
            [None, "", "chain", "chain", str(rng.randrange(30))]
        ),
        dba_name=rng.choice([None, "", "<b>al & SONS</b>", '"café" 茶屋']),
        full_business_address=rng.choice(ADDRESSES),
        neighborhoods_analysis_boundaries=rng.choice(AREAS),
        location=rng.location(),
    )


def _generate_metro_panel(rng):
    return [
        make_metro_month(
            month,
            rng.choice(
                [None, math.nan, 0.0, 12345678.5, *[rng.uniform(5e5, 6e5)] * 12]
            ),
            metro,
            release,
            active_listing_count=rng.choice(
                [None, 7, rng.randrange(900), rng.randrange(900)]
            ),
            median_days_on_market=rng.choice([math.nan, 30.0]),
        )
        for release in RELEASES
        for metro, sample_rate in ((41860, 0.9), (1, 0.9), (2, 0.3), (3, 0.03))
        for month in MONTHS + (BAD_MONTHS if metro != 41860 else [])
        if rng.random() < sample_rate
    ]


def _generate_county_panel(rng):
    charted_counties = [
        ["napa, ca", "\xa0Napa, CA\t"],
        ["contra costa, ca"],
        ["San Mateo, ca "],
    ]
    other_counties = [
        "o'dell, qa",
        " O'DELL, QA",
        "peña,  qa",
        "a, b, qa",
        "napa,ca",
        "nowhere",
        "",
        " ",
    ]
    rows = []
    for release in RELEASES:
        for month in MONTHS + BAD_MONTHS:
            names = rng.sample(other_counties, 5) + [
                rng.choice(variants) for variants in charted_counties if month in MONTHS
            ]
            rows += [
                make_county_month(
                    month, name, rng.choice(MEASURES), rng.choice(MEASURES), release
                )
                for name in names
            ]
    return rows


def _generate_listing_file(rng):
    values_by_column = {
        "cbsa_code": ["41860", '"41860"', "7", "n/a", " 7", "1" * 19],
        '"month_date_yyyymm"': ["202501", '"202502"', "202513", ""],
        "median_listing_price": ['"1,250"', " 5e3 ", "N/A", '"700"', ""],
        "active_listing_count": ["12", "NaN"],
        "median_days_on_market ": ["3"],
        '"title, long"': ['"A, ""B"", C\\"', '""', "plain"],
    }
    header = rng.sample(list(values_by_column), rng.choice([4, 6, 6, 6]))
    lines = [
        ",".join(
            rng.choice(values_by_column[name])
            for name in header[: rng.choice([0, 3, 6, 6, 6])]
        )
        for _ in range(rng.choice([0, 8, 20]))
    ]
    text = rng.choice(["\n", "\r\n"]).join(
        [",".join(header), *lines, rng.choice(["", '"End, a"'])]
    )
    return make_listing_file(text, rng.choice(["2025-11-01", "2025-11-02"]))


def _generate_record(rng):
    numbers = [None, "37.5", "-1e2", " 1", "NaN", "9,9", ""]
    timestamps = [
        None,
        "2025-03-09T02:30:00",
        "2025-03-10T13:38:00.123456",
        "2025-02-30T00:00:00",
    ]
    timestamps += ["2025-03-10T24:00:00", "2025-03-10", "2025-03-10T13:38:00Z"]
    ids = [None, "1", "2", "3", "007", "tmp-1", "9" * 19, "-1"]
    locations = [
        point(-122, 37.5),
        point(1.5),
        point("1", "2"),
        point(1, None),
        "POINT (1 2)",
        [1, 2],
    ]
    values_by_field = {
        "service_request_id": ids,
        "record_id": ids,
        "requested_datetime": timestamps,
        "issued_date": timestamps,
        "lat": numbers,
        "long": numbers,
        "service_name": SERVICES,
        "service_subtype": [None],
        "description": ADDRESSES,
        "location": [None, json.dumps(point(1, 2)), point(1.25, 2, 3), *locations],
        "attachment": [{"results": [1]}],
    }
    return {
        key: rng.choice(values)
        for key, values in values_by_field.items()
        if rng.random() < 0.7
    }


def _generate_portal_pages(rng):
    malformed_bodies = [
        None,
        "",
        "[",
        "[{}] x",
        "[{}]]",
        "[1]",
        "[{}, null]",
        '{"results": {}}',
        "null",
    ]
    rows = []
    for pull_id in range(60):
        dataset = rng.choice(["service_requests", "permits"])
        n_pages = rng.randint(1, 4)
        for page_index in [
            *range(n_pages),
            *rng.choices(range(n_pages), k=rng.randrange(3)),
        ]:
            n_records = (
                2 if page_index < n_pages - 1 else rng.choice([0, 1, 1, 1, 2, 3])
            )
            records = [_generate_record(rng) for _ in range(n_records)]
            valid_bodies = [
                records,
                {"page": page_index, "results": records},
                f" \n{json.dumps(records)} ",
            ]
            attempt = make_page_fetch(
                rng.choice(malformed_bodies if rng.random() < 0.15 else valid_bodies),
                offset=2 * page_index,
                pull=pull_id,
                status=rng.choice([200] * 18 + [None, 500]),
                fetched=rng.choice(["2025-11-09", "2025-11-10"]),
                dataset=dataset,
            )
            rows.append(attempt)
    return rows


def _generate_source_check(rng):
    return check(
        datetime(2025, 10, 1) + timedelta(days=rng.randrange(20)),
        rng.choice([None, "", "a", "b"]),
        rng.choice([None, "", "Mon", "Tue"]),
        rng.choice([*RELEASES, date(2024, 1, 1)]),
        rng.choice(["metro", "county", "other"]),
    )


def generate_edge_case_tables(seed=1):
    rng = EdgeCaseGenerator(seed)
    blank_files = [make_listing_file(body) for body in (None, "", "\n")]
    return {
        "service_requests": _generate_requests(rng),
        "incidents": rng.with_repeats([_generate_incident(rng) for _ in range(600)]),
        "permits": [_generate_permit(rng) for _ in range(200)],
        "businesses": [_generate_business(rng) for _ in range(200)],
        "metro_panel": _generate_metro_panel(rng),
        "county_panel": _generate_county_panel(rng),
        "listing_files": blank_files + [_generate_listing_file(rng) for _ in range(40)],
        "portal_pages": _generate_portal_pages(rng),
        "source_checks": [_generate_source_check(rng) for _ in range(90)],
        "topic_rules": RULES,
        "request_closures": rng.with_repeats(
            [
                make_closure(rng.randrange(-5, 320) * 5000, rng.time())
                for _ in range(500)
            ]
        ),
        "product_texts": TEXTS,
    }
