import json
from datetime import date, datetime
from random import Random

from pyspark.sql import functions as F

from filmlake.functions.json_text import is_strict_json, get_string_field
from filmlake.functions.text import (
    distinct_items,
    is_blank,
    list_items,
    trim_white_space,
    words,
)
from filmlake.functions.times import (
    epoch_micros,
    start_of_hour,
    start_of_month,
    time_slot,
)
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_evaluates_to(spark, column_fn, expected, data_type="string"):
    assert evaluate(spark, column_fn, expected, data_type) == expected


def is_valid_python_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_list_parsing_preserves_empty_and_untrimmed_items(spark):
    assert_evaluates_to(
        spark,
        list_items,
        {None: None, "": None, "a": ["a"], "a,, b,": ["a", "", " b", ""]},
    )
    assert_evaluates_to(
        spark, distinct_items, {None: [], "": [], "b,a,b": ["a", "b"], ",": [""]}
    )


def test_words_extracts_alphanumeric_tokens(spark):
    assert_evaluates_to(
        spark,
        words,
        {None: None, "--": [], "It's R2_D2, ЁЖ🎬é": ["it", "s", "r2", "d2", "ёж", "é"]},
    )


def test_trim_and_is_blank_handle_unicode_whitespace(spark):
    assert_evaluates_to(
        spark,
        trim_white_space,
        {"\u00a0\t a b\u3000\n": "a b", "\u200bx": "\u200bx", " ": "", None: None},
    )
    assert_evaluates_to(
        spark,
        is_blank,
        {None: True, "": True, "\u2003\x85": True, " x\n": False, "\x1f": False},
    )


def test_strict_json_matches_python_parser_on_fuzzed_documents(spark):
    # Synthetic documents, deliberately corrupted by random edits.
    rng = Random(3)
    nested_json = '{"a": [1, -2.5e+3, true], "b": {"c": null, "": "x\\"\\u00e9\\\\"}}'
    documents = [nested_json, '[[], {}, "a,b", 0]', '"s"', "10"]
    fragments = ["", *'"\\,:[]{}0-.e \t\nu', "NaN", "true", '""']
    texts = set(documents)
    while len(texts) < 6000:
        text = rng.choice(documents)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(3) :]
            )
        texts.add(text)
    expected = {text: is_valid_python_json(text) for text in texts}
    assert 300 < sum(expected.values()) < 5700
    assert_evaluates_to(spark, lambda text: is_strict_json(text, 64), expected)


def test_strict_json_limits_depth_but_not_length(spark):
    expected = {
        "[" * 64 + "]" * 64: True,
        "[" * 65 + "]" * 65: False,
        '{"a":' * 64 + "1" + "}" * 64: True,
        '{"a":' * 64 + "[]" + "}" * 64: False,
        json.dumps(["[" * 100]): True,
        json.dumps([{"a": [i]} for i in range(20_000)]): True,
        json.dumps('"\n' * 100_000): True,
        "9" * 5000: True,
    }
    assert_evaluates_to(spark, lambda text: is_strict_json(text, 64), expected)


def test_get_string_field_returns_only_top_level_strings(spark):
    expected = {
        '{"name": " a\\"\\u00e9\\n"}': ' a"é\n',
        '{"name": ""}': "",
        '{"n\\u0061me": "escaped key"}': "escaped key",
        '{"name": "first", "name": "last"}': "last",
        '{"name": "first", "name": 2}': None,
        '{"name": "first", "name": null}': None,
        '{"name": true}': None,
        '{"name": ["x"]}': None,
        '{"Name": "x", "sname": "y", "inner": {"name": "z"}}': None,
        '[{"name": "x"}]': None,
        '"name"': None,
        None: None,
    }
    assert_evaluates_to(spark, lambda text: get_string_field(text, "name"), expected)


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 45, 0, 7)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert_evaluates_to(
        spark,
        epoch_micros,
        {dst_gap_ts: 1_741_488_300_000_007, pre_epoch_ts: -1},
        "timestamp_ntz",
    )
    assert_evaluates_to(
        spark,
        lambda ts: time_slot(ts, 30),
        {dst_gap_ts: 967_493, pre_epoch_ts: -1},
        "timestamp_ntz",
    )
    assert_evaluates_to(
        spark, start_of_hour, {dst_gap_ts: datetime(2025, 3, 9, 2)}, "timestamp_ntz"
    )
    assert_evaluates_to(
        spark,
        start_of_month,
        {dst_gap_ts: date(2025, 3, 1), None: None},
        "timestamp_ntz",
    )
