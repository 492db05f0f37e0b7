import hashlib
import math

import pytest
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql.functions import col, lit

from wardcast.admissions import AGE_YEARS
from wardcast.functions.draws import portable_hash_uniform
from wardcast.functions.recoding import (
    cast_double,
    equality_flag,
    encode_ordinal,
    regex_replace,
    threshold_flag,
)
from wardcast.functions.vectors import (
    densify,
    is_valid_vector,
    one_hot,
    vector_error_reason,
)


@pytest.fixture
def apply(spark):
    def evaluate(expression, data_type, *values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate


def test_encode_ordinal_requires_exact_match(apply):
    ages = apply(
        lambda x: encode_ordinal(x, AGE_YEARS),
        "string",
        "0-10",
        "91-100",
        "100-105",
        " 0-10",
        "",
        None,
    )
    assert ages == [5, 95, None, None, None, None]


def test_regex_replace_applies_rules_sequentially(apply):
    rules = [("a-b", "c"), (r"(c+)\.", "<$1>"), ("<", "")]
    assert apply(
        lambda x: regex_replace(x, rules), "string", "a-bc. a-b", "A-B", None
    ) == ["cc> c", "A-B", None]


def test_cast_double_parses_only_plain_decimals(apply):
    inputs = ["25", " -1.5 ", "1d", "2\n", "0x10", "Non-2", "２", "", None]
    assert apply(cast_double, "string", *inputs) == [25, -1.5, *[None] * 7]


def test_flags_are_zero_on_null(apply):
    assert apply(lambda x: equality_flag(x, lit(1)), "int", 1, 2, None) == [1, 0, 0]
    assert apply(lambda x: threshold_flag(x, 1), "int", 1, 2, None) == [0, 1, 0]


def test_portable_hash_uniform_matches_hashlib(apply):
    keys = [0, -7, 2**40]
    expected = [
        int(hashlib.md5(f"split:42:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    assert (
        apply(lambda _: portable_hash_uniform("x", "split", 42), "bigint", *keys)
        == expected
    )


def test_vector_validation_reports_error_reasons(apply):
    vectors = [
        [0.0, -999.0],
        None,
        [],
        [1.0],
        *[[1.0, bad] for bad in (None, math.nan, math.inf, -math.inf)],
    ]
    reasons = [None, "absent", "wrong_width", "wrong_width", *["not_finite"] * 4]
    assert (
        apply(lambda x: vector_error_reason(x, 2), "array<double>", *vectors) == reasons
    )
    assert apply(lambda x: is_valid_vector(x, 2), "array<double>", *vectors) == [
        reason is None for reason in reasons
    ]


@pytest.mark.parametrize("width", [1, 3, 500])
def test_one_hot_supports_any_width(apply, width):
    zeros = [0.0] * (width - 1)
    assert apply(lambda x: one_hot(x, width), "int", 0, width - 1, None) == [
        [1.0, *zeros],
        [*zeros, 1.0],
        None,
    ]


def test_densify(spark):
    df = spark.createDataFrame([(Vectors.sparse(3, {1: 2.0}),)], ["x"])
    dense = df.select(densify(col("x"))).first()[0]
    assert isinstance(dense, DenseVector) and list(dense) == [0, 2, 0]
