import json
import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicsieve.functions import names, oversized_json, qa, strict_json, text
from topicsieve.functions.metadata import decode_list
from topicsieve.functions.vectors import is_usable

from . import brute_force, made_up
from .helpers import make_df, rows


def evaluate(spark, column_fn, values, value_type="string") -> list:
    input_df = make_df(
        spark, f"value {value_type}", [{"value": value} for value in values]
    )
    return [
        row["result"]
        for row in rows(input_df.select(column_fn(input_df.value).alias("result")))
    ]


def add_corrupted_samples(samples: list[str], count: int) -> list[str]:
    """Return the samples plus `count` copies mutated by random insertion, deletion or truncation."""
    rng, texts = random.Random(0), list(samples)
    for _ in range(count):
        sample = rng.choice(samples)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(sample))
            inserted = rng.choice(
                ["", *"[]{},:\"'\\ \n\t0-.x", "null", "NaN", "],[", "]}"]
            )
            sample = (
                sample[:position]
                + inserted
                + sample[position + rng.choice([0, 0, 1, 1, 99]) :]
            )
        texts.append(sample)
    return texts


def parses(json_text: str) -> bool:
    try:
        brute_force.parse_strict_json(json_text)
    except ValueError:
        return False
    return True


def test_unicode_whitespace_matches_python_isspace():
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.UNICODE_WHITESPACE) == whitespace


def test_length_check_counts_code_points_after_stripping(spark):
    texts = ["\tabcd\n", "abcde", "\xa0abcd\x1f", "🙂🙂🙂🙂", "a   b", "", None]
    expected = [False, True, False, False, True, False, False]
    assert evaluate(spark, text.is_embeddable, texts) == expected


def test_words_digest_normalizes_only_whitespace(spark):
    texts = ["a b", f"\n a{text.UNICODE_WHITESPACE}b ", "ab", "a B", None]
    baseline, spaced, joined, upper, null = evaluate(spark, text.words_digest, texts)
    assert baseline == spaced and baseline not in (joined, upper) and null is None


def test_file_label(spark):
    texts = [
        "Hay_fever: an allergy",
        "a/b? c",
        "",
        " \n",
        None,
        "??? x",
        "🙂" * 120,
        "\xa0a\xa0b",
    ]
    assert evaluate(spark, names.file_label, texts) == [
        *map(brute_force.file_label, texts)
    ]


def test_answer_and_year_parsing(spark):
    assert evaluate(spark, qa.answer, [" YES\xa0", "n", None]) == ["yes", None, None]
    years = ["2020", "0999", "2020\n", " 2020", "20201", "२०२०", ""]
    assert evaluate(spark, qa.year_number, years) == [2020, 999, *[None] * 5]


def test_vector_validation(spark):
    vectors = [[0.0], [3e38, -3e38], *made_up.INVALID_VECTORS]
    expected = [True, True] + [False] * len(made_up.INVALID_VECTORS)
    assert evaluate(spark, is_usable, vectors, "array<float>") == expected


def test_json_validation_is_strict(spark):
    samples = [
        r'{"a": {"b": ["x\"y", "z\\", 1.5, null]}, "c": true}',
        '["a", [1], {}]',
        '"s"',
        "1",
    ]
    texts = add_corrupted_samples(samples, 4000) + [
        '1],"sealed":[2,3',
        "1, 2",
        "",
        "{} {}",
    ]
    assert evaluate(spark, strict_json.is_valid, texts) == [*map(parses, texts)]
    is_object = [
        parses(json_text) and isinstance(json.loads(json_text), dict)
        for json_text in texts
    ]
    parsed_objects = evaluate(spark, strict_json.parse_object, texts)
    assert [parsed is not None for parsed in parsed_objects] == is_object


@pytest.mark.parametrize("separator", [None, "\n", ","])
def test_list_decoding(spark, separator):
    samples = [
        '[" a ", "", null]',
        '[7, true, {"z": 1, "a": [2.5]}]',
        "a\n\n b, c,",
        "['a']",
        "[]",
    ]
    texts = [
        *add_corrupted_samples(samples, 2000),
        "[1] a [2]",
        "",
        None,
        ' ["x"]\n',
        '"a, b"',
    ]
    expected = [brute_force.restore_list(encoded, separator) for encoded in texts]
    assert (
        evaluate(spark, lambda value: decode_list(value, separator), texts) == expected
    )


def test_list_decoding_preserves_number_literals(spark):
    json_text = '[12345678.5, 0.0001, 1e400, -0, {"a": [1.50, "\\"#2"]}, "#3", "4"]'
    expected = [
        "12345678.5",
        "0.0001",
        "1e400",
        "-0",
        '{"a":[1.50,"\\"#2"]}',
        "#3",
        "4",
    ]
    assert evaluate(spark, decode_list, [json_text, "[{1: 2}]"]) == [
        expected,
        ["[{1: 2}]"],
    ]


def test_fallback_json_parser_is_strict(spark):
    samples = [
        r'{"a": {"b": ["x\"y", [[{"z\\": 1.5}], null]], "c": {"d": 2}}, "c": true}',
        "[1]",
    ]
    texts = [
        *filter(None, add_corrupted_samples(samples, 3000)),
        '{"a": NaN}',
        "{1: 2}",
        "1 2",
    ]
    results = evaluate(spark, oversized_json.read_again, texts)
    assert [result["is_valid"] for result in results] == [*map(parses, texts)]
    member_names = [
        result["members"] and [member["name"] for member in result["members"]]
        for result in results
    ]
    parsed_values = [parses(json_text) and json.loads(json_text) for json_text in texts]
    assert member_names == [
        list(value) if isinstance(value, dict) else None for value in parsed_values
    ]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.lists(st.none() | st.text() | st.text('\\"u01AF\x1f\x0b')), min_size=20)
)
def test_list_encoding_matches_json_dumps_and_round_trips(spark, lists):
    encoded = evaluate(spark, strict_json.format_list, lists, "array<string>")
    assert encoded == [json.dumps(items, ensure_ascii=False) for items in lists]
    stripped = [[item and item.strip() for item in items] for items in lists]
    assert evaluate(spark, decode_list, encoded) == stripped
