"""Hand-written test cases for column expressions. All text and JSON inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tagatlas.functions import display, tags, times
from tagatlas.functions.geometry import BoundingBox, to_lon_lat_order, parse_box
from tagatlas.functions.strict_json import parse_object
from tagatlas.functions.tags import RULE_VARIANTS, TagRules
from tagatlas.sources.tables import DataFolder
from tests.support import EPOCH, timestamp_at, frame, reference_clean_tags, rows

# Each case is a token and its expected tag for the stream, fused and unfused variants (None if dropped).
CLEANING_CASES = [
    ("#StayHome", "#StayHome", "#StayHome", "#StayHome"),
    ("#stayhome", "#stayhome", "#stayhome", "#stayhome"),
    ("#COVID", "#covid19", "#covid19", "#covid19"),
    ("#Coronavirus.", "#covid19", "#Coronavirus", "#covid19"),
    ("#COVIDー19", "#covid19", "#covid19", "#covid19"),
    ("#covid__19", "#covid19", "#covid19", "#covid19"),
    ("covid19-virus", None, None, None),
    ("#covid19!!", "#covid19!", "#covid19!", "#covid19!"),
    ("#lockdown,", "#lockdown", "#lockdown", "#lockdown"),
    ("#masks;", "#masks;", "#masks;", "#masks;"),
    ("(#masks)", None, None, None),
    ("#masks).", "#masks)", "#masks)", "#masks)"),
    ("#support", None, None, "#support"),
    ("#support.", "#support", "#support", "#support"),
    ("#breaking", None, None, None),
    ("#WATCH", None, None, "#WATCH"),
    ("#BREAKING:", "#BREAKING", "#BREAKING", "#BREAKING"),
    ("#lockd…", None, None, None),
    ("#a@b", None, None, None),
    ("#", None, None, None),
    ("#!", "#", "#", "#"),
    ("#one#two", "#one#two", "#one#two", "#one#two"),
    ("#😷", "#😷", "#😷", "#😷"),
    ("#end.\u2028", "#end.\u2028", "#end.\u2028", "#end.\u2028"),
]


def evaluate_expression(spark, expression, values, data_type="STRING") -> list:
    """Apply the column expression to each value and return the results in input order."""
    df = frame(spark, f"number INT, value {data_type}", enumerate(values))
    results = dict(rows(df.select("number", expression(F.col("value")))))
    return [results[index] for index in range(len(values))]


@pytest.mark.parametrize(("column", "variant"), list(enumerate(RULE_VARIANTS, start=1)))
def test_cleaning_variants(spark, column, variant):
    texts = [case[0] for case in CLEANING_CASES]
    actual = evaluate_expression(
        spark, lambda text: tags.tags_of(text, RULE_VARIANTS[variant]), texts
    )
    assert actual == [[case[column]] if case[column] else [] for case in CLEANING_CASES]


def test_only_spaces_and_line_breaks_separate_tokens(spark):
    texts = ["#a  #b\r\n#c\r#d", "#a\t#b x\u00a0#c", "", None]
    assert evaluate_expression(spark, tags.tokens, texts) == [
        ["#a", "#b", "#c", "#d"],
        ["#a\t#b", "x\u00a0#c"],
        [],
        None,
    ]
    assert evaluate_expression(spark, tags.tags_of, texts) == [
        ["#a", "#b", "#c", "#d"],
        ["#a\t#b"],
        [],
        None,
    ]


def test_tags_match_python_reference(spark, awkward):
    posts_df = DataFolder(spark, awkward)["posts"]
    for text, actual in rows(posts_df.select("text", tags.tags_of(F.col("text")))):
        assert (actual or []) == reference_clean_tags(text)


def test_long_text_is_not_truncated(spark):
    text = "word " * 200_000 + "#Covid."
    assert evaluate_expression(spark, tags.tags_of, [text]) == [["#covid19"]]
    assert evaluate_expression(spark, tags.has_term, [text]) == [True]


def test_tag_rules_support_custom_topic(spark):
    rules = TagRules("#flood", ("#Floods",), ("#ad",), punctuation=";", fold_case=True)
    actual = evaluate_expression(
        spark, lambda text: tags.tags_of(text, rules), ["#FLOODS; #AD #Rain. #watch"]
    )
    assert actual == [["#flood", "#rain.", "#watch"]]


def test_terms_match_whole_tokens_ignoring_one_trailing_punctuation_mark(spark):
    texts = ["#COVID, Covid19-Virus", "#covid19x (#covid) #covid19!! a\t#covid", None]
    assert evaluate_expression(spark, tags.matched_terms, texts) == [
        ["#covid", "covid19-virus"],
        [],
        None,
    ]
    assert evaluate_expression(spark, tags.has_term, texts) == [True, False, False]


def test_terms_are_literal_and_are_not_stripped(spark):
    terms = ["a.c", "Wow!", "two words", ""]
    texts = ["abc a.c", "wow!", "wow!!", "two words", "!"]
    actual = evaluate_expression(
        spark, lambda text: tags.matched_terms(text, terms), texts
    )
    assert actual == [["a.c"], [], ["wow!"], [], []]
    assert evaluate_expression(
        spark, lambda text: tags.has_term(text, []), ["", "a"]
    ) == [False, False]


def test_parse_object_requires_exactly_one_valid_json_object(spark):
    valid = [
        '{"a": "x"}',
        ' {"b": [1], "a": "x"}\n',
        '{"a": "y", "a": "x"}',
        '{"_seal":1,"a":"x"}',
    ]
    invalid = [
        '{"a": "x"} 1',
        '{"a": "x"},{}',
        '{"a": "x"}]}',
        '{}],"items":[{},{"a": "x"}',
        '"a"',
    ]
    invalid += [
        '{"a": "x", "b": "\\q"}',
        '{"a": "raw\ttab"}',
        "{a: 1}",
        "[{}]",
        "null",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark, lambda text: parse_object(text, "a STRING"), valid + invalid
    )
    assert actual == [{"a": "x"}] * len(valid) + [None] * len(invalid)


def test_bounding_box_parsing(spark):
    texts = ["1,2,3,4", " -1.5 , +2,3. ,.4", "1,2,3", "1,2,3,1e1", "1,2,3,4\n", None]
    corners = evaluate_expression(
        spark, lambda text: to_lon_lat_order(parse_box(text)), texts
    )
    assert [tuple(box.values()) for box in corners[:2]] == [
        (2, 1, 4, 3),
        (2, -1.5, 0.4, 3),
    ]
    assert evaluate_expression(spark, parse_box, texts[2:]) == [None] * 4
    assert BoundingBox.parse(texts[1]) == (-1.5, 2, 3, 0.4)
    with pytest.raises(ValueError, match="four"):
        BoundingBox.parse("1,2,3")


def test_severity_band_lower_bounds_are_exclusive(spark):
    counts = [0, 100, 101, 100_000, 100_001, None]
    assert evaluate_expression(spark, display.severity_band, counts, "BIGINT") == [
        0,
        0,
        1,
        6,
        7,
        0,
    ]
    labels = evaluate_expression(spark, display.band_label, [0, 6, 7], "INT")
    assert labels == ["0–100", "50000–100000", "100000+"]


def test_region_slug_replaces_each_space(spark):
    assert evaluate_expression(spark, display.region_slug, ["New  É ", None]) == [
        "new--é-",
        None,
    ]


def test_windows_and_days_are_epoch_aligned_in_any_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    unix_epoch_offset = -EPOCH.timestamp()
    timestamps = [
        timestamp_at(10),
        timestamp_at(9.999999),
        timestamp_at(-0.000001),
        timestamp_at(unix_epoch_offset - 1),
    ]
    window_starts = evaluate_expression(
        spark, lambda ts: times.floor_time(ts, 10), timestamps, "TIMESTAMP"
    )
    assert window_starts == [
        timestamp_at(10),
        timestamp_at(0),
        timestamp_at(-10),
        timestamp_at(unix_epoch_offset - 10),
    ]
    days = evaluate_expression(spark, times.utc_day, timestamps[1:], "TIMESTAMP")
    assert days == [date(2021, 3, 1), date(2021, 2, 28), date(1969, 12, 31)]
