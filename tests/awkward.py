"""Small input tables covering ties, boundary values, nulls, duplicates and malformed records.

All posts, messages and files are synthetic test data, and many are intentionally corrupted.
"""

import json
import math
from datetime import date, timedelta
from random import Random

from tests.support import timestamp_at

SECONDS_PER_DAY = 86_400
# Region codes that are unsafe in a path, look like numbers, or are empty.
ABBRS = ["EL", "EL", "EL", "a/b=c", "07", "É *", "", "el", "XX"]
TAGS = ["#covid19"] * 6 + [
    *(
        "#COVID__19 #Covid__19 #masks #Masks #masts #maskss #asks #lockdown #lockdwon".split()
    ),
    *(
        '#lockdown😷 #lockdownＺ #😷 #ＺＯ #é #É #a,b #q"x #back\\slash #t1 #t2 #t3 #t4'.split()
    ),
    "#tab\tbed",
    "#no\u00a0break",
    "#line\u2028",
]
TOKENS = TAGS + [
    *(
        "#COVID #Coronavirus. #COVIDー19 covid19-virus COVID19-VIRUS! #covid19!! (#covid)".split()
    ),
    *(
        "#support #support. #breaking #WATCH #BREAKING: #lockd… #a@b # #! #one#two #masks).".split()
    ),
    *("word Word! other ! RT @someone".split()),
    "#dot.\u2028",
    "",
]
REGIONS = [
    ("01", "Elm", "EL", 0.0, 0.0, 2.0, 2.0),
    ("02", ' Quote "d", Vale ', "a/b=c", 1.0, 1.0, 3.0, 3.0),
    ("03", "Corner", "07", 3.0, 3.0, 4.0, 4.0),
    ("04", "Süd\nWest", "É *", -2.0, -2.0, 0.0, 0.5),
    ("05", "", "", -100.0, -200.0, 100.0, 1.0),
    ("06", "Reversed", "el", 2.0, 2.0, 0.0, 0.0),
    ("07", "Endless", "NO", 3.5, -math.inf, math.inf, math.inf),
]


def make_square_ring(west: float, south: float, side: float) -> list[list[float]]:
    """Return the coordinates of a square as a closed linear ring."""
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _make_geometry(geometry_type: str, coordinates: list) -> dict:
    return {"type": geometry_type, "coordinates": coordinates}


POLYGON_WITH_HOLE = _make_geometry(
    "Polygon", [make_square_ring(0.1, 0.1, 2), make_square_ring(0.6, 0.6, 0.5)]
)
OVERLAPPING_MULTIPOLYGON = _make_geometry(
    "MultiPolygon",
    [[make_square_ring(0.9, 0.9, 1.5)], [make_square_ring(1.4, 1.4, 1.5)]],
)
UNCLOSED_POLYGON = _make_geometry(
    "Polygon", [[[-190.1, -2.2], [0.3, -2.1], [0.31, 3.3]]]
)
MAP_FEATURES = [
    ("01", "Feature", ("Elm", 1.5), json.dumps(POLYGON_WITH_HOLE, indent=1)),
    ("02", "Feature", ("Twin Name", math.nan), json.dumps(OVERLAPPING_MULTIPOLYGON)),
    ("03", "Feature", ("Twin Name", None), '{"type":"Polygon","coordinates":[[[0,0],'),
    ("04", "Feature", ('Süd "West"', math.inf), json.dumps(UNCLOSED_POLYGON)),
    ("05", "Feature", ("", 0.0), None),
    ("06", "Feature", None, json.dumps(_make_geometry("Point", [1, 1]))),
    ("99", "Feature", ("No Region", 2.0), json.dumps(_make_geometry("Polygon", []))),
]
COUNTIES = [
    {
        "type": "Feature",
        "id": "1",
        "properties": {"name": 'a "},]" {'},
        "geometry": POLYGON_WITH_HOLE,
    },
    {
        "type": "Feature",
        "id": 2,
        "properties": {"density": 4},
        "geometry": OVERLAPPING_MULTIPOLYGON,
    },
    {"type": "Feature", "id": "01", "properties": None, "geometry": UNCLOSED_POLYGON},
    {"type": "Feature", "id": "1", "geometry": _make_geometry("Polygon", [[]])},
    {
        "type": "Feature",
        "properties": {"name": "é\\", "density": 0.25},
        "geometry": None,
    },
]
_FEATURE_COLLECTION_JSON = json.dumps(
    {"type": "FeatureCollection", "features": COUNTIES}
)
MAP_CONTENTS = [
    _FEATURE_COLLECTION_JSON,
    f"// layer\nvar data = {_FEATURE_COLLECTION_JSON};\n",
    f"var data = {_FEATURE_COLLECTION_JSON[:-2]},\n]}};",
    f'{_FEATURE_COLLECTION_JSON[:-2]} , ], "bbox": [0, 1]}}',
    '{"features": []}',
    _FEATURE_COLLECTION_JSON[:-40],
    f"{_FEATURE_COLLECTION_JSON} {_FEATURE_COLLECTION_JSON}",
    '{"features": [,]}',
    '{"features": [{"id": "1", "sizes": [1, 2,]}]}',
    '{"features": {"id": "1"}}',
    "{'features': []}",
    '{"type": "FeatureCollection"}',
    "} no map here {",
    "",
    None,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \r\n\t",
    "Service Unavailable",
    "null",
    '[{"text": "#masks"}]',
    '{"text": "#masks"',
    '{"text": "#masks"} trailing',
    '{"text": "#masks"}{"text": "#masks"}',
    '{"text": "#masks"},{"text": "#masks"}',
    "{'text': '#masks'}",
    '{"text": "#masks",}',
    '{"text": "#masks", "score": NaN}',
    '{"text": 5, "id_str": "5"}',
    '{"text": null, "limit": 5}',
    '{"text": {"text": "#masks"}}',
    '{"quoted_status": {"text": "#masks", "lang": "en"}}',
    '{"limit": {"track": 7}}',
    '{"limit": {}, "text": ""}',
    ' {"text": "#covid", "id_str": 7, "lang": 1, "coordinates": [1, 1], "timestamp_ms": "-1"} ',
    '{"text": "#t1", "coordinates": {"coordinates": ["1", 1]}, "timestamp_ms": "1e3"}',
    '{"text": "#t1", "coordinates": {"coordinates": [1]}, "timestamp_ms": "99999999999999999999"}',
]
STAGED_LINES = [
    ("EL", "part-0.json", '{"hashtags":"#new","count":3}'),
    ("EL", "part-1.json", '{"count":4,"hashtags":"#new","extra":[]}'),
    ("EL", "part-1.json", '{"hashtags":"#uncounted","count":null}'),
    ("EL", "part-1.json", '{"count":-2}'),
    ("EL", "part-1.json", " "),
    ("EL", "part-2.json.tmp", '{"hashtags":'),
    ("EL", "_temporary/part-3.json", '{"hashtags":"#draft","count":1}'),
    ("", "part-0.json", '{"hashtags":"#new","count":0}'),
    ("NEW", "part-0.json", '{"hashtags":"#new","count":1}'),
    ("a/b=c", "part-0.json", '{"hashtags":"#new","count":1}'),
    ("a/b=c", "part-0.json", '{"hashtags":"#new","count":"2"}'),
    ("07", "part-0.json", '{"hashtags":5,"count":1}'),
    ("É *", "part-0.json", '{"hashtags":"#new","count":1.5}'),
    ("el", "part-0.json", '{"hashtags":"#new","count":1} x'),
    ("XX", "part-0.json", ""),
]
SUBSCRIPTIONS = [
    (
        ["#COVID19", "#covid19", "word", "#masks", "", None],
        ["en", "en", None],
        "0,0,2,2",
    ),
    (["#masks)", "#coronavirus.", "#É"], ["en", "es"], " -2.5 , -2 ,4.0, 4 "),
    (["#covid19"], ["EN"], "-1000,-1000,1000,1000"),
    (["#covid19"], ["en"], "2,2,0,0"),
    (["#covid19"], ["en"], "1,1,1,1"),
    (None, ["en"], "0,0,2,2"),
    (["#covid19"], [], "0,0,2,2"),
    *(
        (["#covid19"], ["en"], bbox)
        for bbox in ("0,0,2", "0,0,2,2,", "0,0,2,NaN", "0,0,2,2\n", None)
    ),
]
PAGE_NAMES = [
    "Elm",
    "Elm",
    "elm",
    "Elm ",
    "Twin Name",
    'Süd "West"',
    "No Region",
    "A  É",
    "",
    None,
]


class _RandomRecordGenerator(Random):
    def text(self) -> str:
        words = self.choices(TOKENS, k=self.randrange(9))
        return "".join(
            word + self.choice([" ", " ", " ", "\n", "\r\n"]) for word in words
        )

    def second(self) -> float:
        return self.randrange(-84, 84) * 5 + self.choice([0, 0, 0.000001, 4.999999])

    def coordinate(self) -> float | None:
        if self.random() < 0.1:
            return self.choice([None, None, -185.0, 95.0, 90.0, -0.0])
        return self.choice([self.randrange(-8, 17) / 4, self.randrange(6, 12) / 8])

    def lang(self) -> str | None:
        return self.choice(["en"] * 7 + ["EN", "es", None])

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.06 else value

    def post(self, post_id: int) -> tuple:
        arrival = self.second()
        delay = self.choice([0, 1, 10, 10.000001, -3, 2 * SECONDS_PER_DAY])
        author = self.randrange(9)
        text = self.maybe(self.text())
        point = self.coordinate(), self.coordinate()
        return (
            post_id,
            timestamp_at(arrival - delay),
            timestamp_at(arrival),
            author,
            text,
            self.lang(),
            *point,
        )

    def payload(self) -> str:
        message = {
            "id_str": self.maybe(str(self.randrange(120))),
            "text": self.text(),
            "lang": self.lang(),
            "coordinates": self.maybe(
                {"coordinates": [self.coordinate(), self.coordinate()]}
            ),
            "timestamp_ms": self.maybe(str(self.randrange(10**13))),
        }
        return json.dumps(message, ensure_ascii=self.random() < 0.5)

    def stored_count(self) -> tuple:
        window_start = timestamp_at(
            self.randrange(-17, 1) * SECONDS_PER_DAY + self.choice([-10, 0, 10])
        )
        tag = self.maybe(self.choice([*TAGS, "", "#two words"]))
        return self.choice(ABBRS), window_start, tag, self.maybe(self.randrange(-1, 5))

    def case_report(self) -> tuple:
        county_id = self.randrange(1, 9)
        age_days = self.randrange(20)
        cases = self.choice([0, 100, 101, 500, 2000, 100_000, (20 - age_days) * 40])
        counts = self.maybe(cases), self.maybe(self.randrange(3))
        report_date = self.maybe(date(2021, 3, 1) - timedelta(days=age_days))
        return county_id, "County", self.maybe(ABBRS[county_id]), report_date, *counts


def _add_row_ids(records: list[tuple]) -> list[tuple]:
    return [(row_id, *record) for row_id, record in enumerate(records, start=-3)]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = _RandomRecordGenerator(7)
    posts = [
        rng.post(post_id) for post_id in [-5, 0, *range(10**16 - 200, 10**16 + 200)]
    ]
    payloads = EDGE_CASE_PAYLOADS + [rng.payload() for _ in range(200)]
    lines = [
        (rng.choice(ABBRS), timestamp_at(rng.second()), rng.text()) for _ in range(250)
    ]
    renames = [
        (rng.maybe(rng.choice(TAGS[5:18])), rng.choice(TAGS[5:20])) for _ in range(30)
    ]
    counts = [rng.stored_count() for _ in range(600)]
    reports = [rng.case_report() for _ in range(250)] + [(9, None, "EL", None, 5, 5)]
    delete_notices = [
        json.dumps({"delete": {"status": {"id_str": str(n * n % 130)}}})
        for n in range(40)
    ]
    delete_notices += ['{"delete": {"status": {"id_str": 2}}}', '{"delete": "3"}']
    reposts = [
        (i, ts, received_at, author, f"RT @a_1: {text[:i]}{'…' * (i % 3 > 0)}", *rest)
        for i, (_, ts, received_at, author, text, *rest) in enumerate(
            posts[100:160], start=1
        )
        if text
    ]
    return {
        "posts": posts + posts[:40] + posts[:5] + reposts + reposts[:3],
        "feed_messages": _add_row_ids(
            [(timestamp_at(rng.second()), payload) for payload in payloads]
            + [(timestamp_at(0), n) for n in delete_notices]
        ),
        "text_lines": _add_row_ids(
            lines + lines[:20] + [("EL", timestamp_at(9999), "no tags at the end")]
        ),
        "stored_counts": counts
        + counts[:50]
        + [("EL", timestamp_at(9 * SECONDS_PER_DAY), "#uncounted", 0)],
        "staged_counts": _add_row_ids(STAGED_LINES),
        "tag_renames": _add_row_ids(renames + [("#t1", None)])[::-1],
        "case_reports": reports + reports[:20],
        "map_files": _add_row_ids([("layer.js", content) for content in MAP_CONTENTS]),
        "page_requests": _add_row_ids(
            [(timestamp_at(rng.second()), name) for name in PAGE_NAMES * 12]
        ),
        "regions": REGIONS,
        "map_features": MAP_FEATURES,
        "subscriptions": _add_row_ids(SUBSCRIPTIONS),
    }
