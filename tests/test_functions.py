"""Edge-case tests for column functions. The malformed inputs are synthetic."""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from barflow.functions import classes, dates, parsing
from barflow.functions.draws import RandomGenerator
from barflow.functions.numeric import normal_quantile
from barflow.operators.frames import create_local_df
from tests.awkward_tables import BAD_DATES
from tests.support import assert_standard_normal, to_sorted_pandas, settings


@pytest.fixture
def apply(spark):
    def evaluate(function, inputs, data_type="string"):
        df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return df.select(function(col("x")).alias("y")).toArrow()["y"].to_pylist()

    return evaluate


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_money_and_volume(spark, apply, ansi):
    texts = [" $1,234.50", "18", "-.5", "N/A", "1e3", "5\n", "", None, "9" * 19]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(parsing.parse_money, texts) == [
            1234.5,
            18,
            -0.5,
            None,
            None,
            None,
            None,
            None,
            1e19,
        ]
        assert apply(parsing.parse_volume, texts) == [None, 18] + [None] * 7


def test_strict_parsing_fails_on_malformed_text_only(apply):
    def parse_strict(text):
        return parsing.parse_money(text, strict=True)

    assert apply(parse_strict, ["$2", " ", None]) == [2, None, None]
    with pytest.raises(PySparkException, match="not a price: N/A"):
        apply(parse_strict, ["N/A"])


def test_date_formats_parse_to_same_timestamp(apply):
    date_strings = [
        "03/07/2022",
        " 3/7/2022 ",
        "2022-03-07",
        "2022-03-06 19:00:00-05:00",
    ]
    assert (
        apply(parsing.parse_timestamp, date_strings)
        == [dt.datetime(2022, 3, 7, tzinfo=dt.UTC)] * 4
    )
    assert set(apply(parsing.parse_timestamp, BAD_DATES)) == {None}


def test_csv_fields(apply):
    lines = ['a,"b,""c""",,', '""', " x ,,"]
    assert apply(parsing.csv_fields, lines) == [
        ["a", 'b,"c"', "", ""],
        [""],
        [" x ", "", ""],
    ]


def test_dates_are_utc_in_any_session(apply):
    timestamps = [
        dt.datetime(2022, 3, 1, 0, 30, tzinfo=dt.UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=dt.UTC),
    ]
    assert apply(dates.utc_date, timestamps, "timestamp") == [
        dt.date(2022, 3, 1),
        dt.date(1969, 12, 31),
    ]
    assert apply(dates.utc_month, timestamps, "timestamp") == [
        dt.date(2022, 3, 1),
        dt.date(1969, 12, 1),
    ]
    shifted = apply(lambda ts: dates.add_days(ts, lit(30)), timestamps, "timestamp")
    assert shifted == [timestamp + dt.timedelta(days=30) for timestamp in timestamps]


def test_normal_quantile(apply):
    probabilities = [1e-13, 1e-4, 0.02425, 0.03, 0.5, 0.9, 0.98, 1 - 1e-9]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert apply(normal_quantile, probabilities, "double") == pytest.approx(
        expected, abs=1e-8
    )


def test_class_functions(apply):
    assert apply(
        classes.argmax, [[0.2, 0.4, 0.4], [0.5, 0.1, 0.5], None], "array<double>"
    ) == [1, 0, None]
    assert apply(classes.class_name, [0, 2, 3, -1, None], "int") == [
        "Down",
        "Up",
        None,
        None,
        None,
    ]
    assert apply(lambda x: classes.one_hot(x, 3), [1, 3, None], "int") == [
        [0, 1, 0],
        None,
        None,
    ]
    assert apply(classes.binarize, [0.5, 0.51, None], "double") == [0, 1, None]
    assert apply(lambda x: classes.binarize(x, inclusive=True), [0.5], "double") == [1]
    assert apply(
        lambda x: classes.activation(x, "sigmoid"), [-1e9, 0.0, 1e9], "double"
    ) == [0, 0.5, 1]
    assert apply(
        lambda x: classes.probability_columns(x, decimals=3)[0],
        [[0.0625]],
        "array<double>",
    ) == [0.062]


def test_random_samples_match_distributions_and_are_uncorrelated(spark):
    rng = RandomGenerator(["id"])
    columns = {
        "u": rng.uniform("a"),
        "v": rng.uniform("b"),
        "w": RandomGenerator(["id"], seed=1).uniform("a"),
        "z": rng.normal("a"),
        "k": rng.below("c", 7),
    }
    sample = to_sorted_pandas(spark.range(20_000).withColumns(columns))
    assert_standard_normal(sample.z)
    assert_standard_normal((sample.u - 0.5) * np.sqrt(12))
    assert sample.k.value_counts(normalize=True).sort_index().tolist() == pytest.approx(
        [1 / 7] * 7, abs=0.01
    )
    assert np.abs(sample.corr().to_numpy() - np.eye(6)).max() < 0.035
