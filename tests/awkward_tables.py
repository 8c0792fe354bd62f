"""Small input tables covering edge cases. All values, including the malformed text, are synthetic test data."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barflow.functions.classes import probability_names
from barflow.operators.features import INTRADAY, MOMENTUM
from barflow.sources.tables import BAR_VALUES, MEASUREMENTS, PRICES, QUOTE_VALUES
from tests.support import day

NAN, INF = math.nan, math.inf
EDGE_CASE_SYMBOLS = ("", " pad ", "hot", 'q"uo,te', "line\r\nbreak", "é株", "#note")
BAD_NUMBERS = (
    None,
    "",
    "  ",
    "N/A",
    "NaN",
    "Infinity",
    "1e3",
    "1.2.3",
    "1 2",
    "€5",
    "１２",
    "5\n",
    "\t5",
    ".",
    "-",
    "$",
    "5d",
    "0x10",
    "9" * 400,
    "+.5",
    "7.",
    "-3",
    "$ 1,2,3",
    "0",
    "1234567890123456789",
)
BAD_DATES = (
    None,
    "",
    "Totals",
    "2/30/2022",
    "13/1/2022",
    "1/1/22",
    "2022-1-5",
    "2022-02-29",
    "0000-01-01",
    "2022-03-07\n",
    "\t2022-03-07",
    "2022-03-07 10:00:00",
    "2022-03-07T10:00:00+00:00",
    "2022-03-07 10:00:00Z",
    "２０２２-03-07",
    "2022-03-07 25:00:00+00:00",
    "2022-03-07 10:61:00+00:00",
    "001/1/2022",
    "0/1/2022",
)


def write_all(folder: Path, rows: int | None = None) -> None:
    """Write every table as Parquet. ``rows`` limits the row count of all tables except the saved models."""
    market_builders = (price_bars, raw_quotes, quote_files)
    for build in (
        *market_builders,
        direction_scores,
        binary_scores,
        regression_scores,
        flowers,
        subscribers,
    ):
        pq.write_table(
            build(random.Random(7))[:rows],
            folder / f"{build.__name__}.parquet",
            row_group_size=500,
        )
    for build in (saved_tree, saved_networks):
        pq.write_table(build(random.Random(7)), folder / f"{build.__name__}.parquet")


def _generate_random_walk(
    rng: random.Random, timestamps: list[dt.datetime], price: float = 50.0
) -> list[dict]:
    bars = []
    for ts in timestamps:
        open_price = round(price * rng.gauss(1, 0.004), 2)
        price = round(price * rng.gauss(1, 0.02), 2)
        high = max(open_price, price) + rng.randint(1, 60) / 100
        low = min(open_price, price) - rng.randint(1, 60) / 100
        adj_close = price * rng.choice((1, 1, 0.95, 0.5))
        bars.append(
            dict(
                zip(
                    ("ts", *BAR_VALUES),
                    (
                        ts,
                        open_price,
                        high,
                        low,
                        price,
                        adj_close,
                        rng.randint(1, 9_000),
                    ),
                )
            )
        )
    return bars


def _to_arrow_table(rows: list[dict], **types: pa.DataType) -> pa.Table:
    table = pa.Table.from_pylist(rows)
    return table.cast(
        pa.schema(
            [(field.name, types.get(field.name, field.type)) for field in table.schema]
        )
    )


def price_bars(rng: random.Random) -> pa.Table:
    series = {
        "HOT": _generate_random_walk(
            rng,
            [day(i * 0.31) + dt.timedelta(microseconds=i) for i in range(1_300)],
            900,
        ),
        "DAILY": _generate_random_walk(rng, [day(i - 320) for i in range(740)]),
        "NEGATIVE": _generate_random_walk(rng, [day(i) for i in range(40)], -20),
        "OLD": _generate_random_walk(rng, [day(i / 2 - 19_010) for i in range(45)]),
        "MEDIEVAL": _generate_random_walk(rng, [day(i - 300_000) for i in range(30)]),
        "SINGLE": _generate_random_walk(rng, [day(5)]),
        "FLAT": [
            {"ts": day(i), **dict.fromkeys(PRICES, 0.1), "volume": 0} for i in range(90)
        ],
        "BLANK": [{"ts": day(i), **dict.fromkeys(BAR_VALUES)} for i in range(4)],
        **{
            symbol: _generate_random_walk(rng, [day(i) for i in range(2 + 5 * n)])
            for n, symbol in enumerate(EDGE_CASE_SYMBOLS)
        },
    }
    for bar in series["HOT"][:3] + series["HOT"][500:760]:
        bar["close"] = None
    for bar in series["DAILY"][200:230]:
        bar.update(dict.fromkeys(PRICES, 33.3), volume=0)
    for bar in rng.sample(series["HOT"] + series["DAILY"], 30):
        bar[rng.choice(PRICES)] = rng.choice((None, NAN, INF, -INF, 0.0))
    for bar in rng.sample(series["HOT"], 6):
        bar["volume"] = rng.choice((None, 0, 6_000_000_000))

    rows = [
        {"symbol": symbol, **bar} for symbol, bars in series.items() for bar in bars
    ]
    corrections = [
        {**row, "close": rng.choice((None, 48.5)), "volume": 77}
        for row in rng.sample(rows, 40)
    ]
    rows = [
        {
            "bar_id": bar_id,
            **row,
            "received_at": row["ts"]
            + dt.timedelta(days=rng.choice((0,) * 12 + (40, 400))),
        }
        for bar_id, row in enumerate(rows + corrections)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return _to_arrow_table(rows)


def _format_date(rng: random.Random, ts: dt.datetime) -> str:
    local_ts = ts.astimezone(
        dt.timezone(dt.timedelta(minutes=rng.choice((0, -300, 330))))
    )
    return rng.choice(
        (
            f"{ts:%m/%d/%Y}",
            f" {ts.month}/{ts.day}/{ts.year} ",
            f"{ts:%Y-%m-%d}",
            local_ts.isoformat(" "),
        )
    )


def _format_number(rng: random.Random, value: float) -> str:
    return (
        f" {value:,}"
        if isinstance(value, int)
        else rng.choice((f" ${value:,.2f} ", f"{value:.2f}"))
    )


def raw_quotes(rng: random.Random) -> pa.Table:
    downloads = (
        ("DAILY", range(300, 500)),
        ("NEW", range(260)),
        ("NEW", range(0, 260, 13)),
        ("", range(9)),
    )
    rows = [
        {
            "symbol": symbol,
            "date_text": _format_date(rng, bar["ts"]),
            **{f"{name}_text": _format_number(rng, bar[name]) for name in QUOTE_VALUES},
            "received_at": bar["ts"] + dt.timedelta(days=rng.choice((0, 0, 0, 200))),
        }
        for symbol, days in downloads
        for bar in _generate_random_walk(rng, [day(i) for i in days], 1_200)
    ]
    rows += [{**rng.choice(rows), "date_text": text} for text in BAD_DATES]
    for index, text in enumerate(BAD_NUMBERS):
        rows.append(
            {**rows[index], "symbol": "DIRTY", "open_text": text, "volume_text": text}
        )
    rows = [{"quote_id": quote_id, **row} for quote_id, row in enumerate(rows)]
    rows += rows[-60::3]
    rng.shuffle(rows)
    return _to_arrow_table(rows)


def quote_files(_: random.Random) -> pa.Table:
    header = "Date, Close/Last, Volume, Open, High, Low"
    bodies = [
        f"{header}\n01/03/2022, $1.5, 10, $1, $2, $1\n01/04/2022, $2.5, 10, $1, $2, $1\n1/4/2022, $3.5, 11, $1, $2, $1",
        "\ufeffDate,Adj Close,Close,High,Low,Open,Volume\r\n\r\n2022-01-02 19:00:00-05:00,1.1,1.2,2,1,1,N/A\r\n",
        '\n\nRemark,"Date", Open ,High,Low,close,Volume\n"a ""b"", c","1/5/2022","$1,001.5",2,1,,"1,000"\n,,,,,,',
        f"{header}\n1/6/2022, 1, 2, 3, 4\n1/7/2022, 1, 2, 3, 4, 5, 6\n \nTotals, 1, 2, 3, 4, 5\n1/8/2022, 1, 2, 3, 4,",
        "Date,Close,Open,High,Low,Close/Last,Volume,close\n1/9/2022,1,2,3,4,5,6,7",
        f'Note,{header}\n"{"x" * 20_000}",1/10/2022,1,2,3,4,5',
        f"{header}, Open \n1/11/2022,1,2,3,4,5,6",
        "Date,CLOSE,Volume,Open,High,Low\n1/12/2022,1,2,3,4,5",
        "Date,Close,Open,High,Low\n1/13/2022,1,2,3,4",
        f"{header},,\n1/14/2022,1,2,3,4,5,,",
        "The download did not finish.",
        header,
        "\ufeff\r\n\n",
        "",
        None,
    ]
    return _to_arrow_table(
        [
            {"file_id": i, "symbol": "F", "fetched_at": day(i), "body": body}
            for i, body in enumerate(bodies)
        ]
    )


def direction_scores(rng: random.Random) -> pa.Table:
    edge_case_probs = (
        None,
        [],
        [0.5, 0.5],
        [0.1, 0.2, 0.3, 0.4],
        [None, 0.5, 0.5],
        [NAN, 0.2, 0.1],
        [1.5, 0.0, 0.0],
        [-0.1, 0.5, 0.6],
        [0.4, 0.4, 0.2],
        [0.6, 0.2, 0.2],
        [0.0, 0.5, 0.5],
        [0.1, 0.2, 0.7],
        [0.0, 0.0, 0.0],
        [1.0, 0.0, 1.0],
    )
    cases = [
        ("big", rng.choice((0, 1, 2, 2, None, 3, -1)), [rng.random() for _ in range(3)])
        for _ in range(300)
    ]
    cases += [
        ("Big", label, probs) for label, probs in product((0, 2), edge_case_probs)
    ]
    cases += [("sideways", 1, [0.3, 0.4, 0.3])] * 3
    cases += [("unusable", None, [0.1, 0.1, 0.8]), ("no_folds", 0, [0.9, 0.1, 0.0])]
    rows = [
        {
            "score_id": score_id,
            "model": model,
            "fold": None if model == "no_folds" else rng.choice((1, 2, 3, None)),
            "symbol": "S",
            "ts": day(rng.randint(-3, 90)),
            "close": rng.choice((None, NAN, 10.5)),
            "label": label,
            "probs": probs,
            "logged_at": day(rng.randint(0, 99)),
        }
        for score_id, (model, label, probs) in enumerate(cases)
    ]
    return _to_arrow_table(
        rows + rows[::7] + rows[:1] * 150, fold=pa.int32(), label=pa.int32()
    )


def binary_scores(rng: random.Random) -> pa.Table:
    scores = [rng.random() for _ in range(700)]
    cases = [("big", int(rng.random() < score), score) for score in scores]
    cases += [
        ("grid", rng.randint(0, 1), step / 100) for step in range(101) for _ in range(3)
    ]
    cases += [("edges", rng.randint(0, 1), step * 0.1) for step in range(11)]
    cases += [
        ("dirty", *case)
        for case in product(
            (0, 1, 2, None), (None, NAN, INF, -1.0, 1.1, -0.0, 0.0, 1.0)
        )
    ]
    cases += [("constant", i % 2, 0.5) for i in range(120)] + [("ones", 1, 0.25)] * 4
    cases += [
        ("zeros", 0, 0.1),
        ("zeros", 0, 0.9),
        ("single", 1, 0.7),
        ("unusable", None, 0.5),
    ]
    rng.shuffle(cases)
    rows = [
        dict(zip(("row_id", "model", "label", "score"), (row_id, *case)))
        for row_id, case in enumerate(cases)
    ]
    return _to_arrow_table(rows, label=pa.int32())


def regression_scores(rng: random.Random) -> pa.Table:
    cases = [("good", float(i), i + rng.gauss(0, 2)) for i in range(600)]
    cases += [("bad", float(i), -5.0 * i) for i in range(9)]
    cases += (
        [("constant", 0.1, rng.random()) for _ in range(30)]
        + [("exact", 0.1, 0.1)] * 7
        + [("single", 1.0, 2.0)]
    )
    cases += [
        ("unusable", *case)
        for case in ((None, 1.0), (1.0, NAN), (INF, 1.0), (1.0, -INF))
    ]
    rng.shuffle(cases)
    return _to_arrow_table(
        [
            dict(zip(("row_id", "model", "label", "prediction"), (i, *c)))
            for i, c in enumerate(cases)
        ]
    )


def flowers(rng: random.Random) -> pa.Table:
    rows = []
    for flower_id in range(300):
        features = {
            name: round(rng.gauss(2 + flower_id % 3 * (i + 1), 0.4), 1)
            for i, name in enumerate(MEASUREMENTS)
        }
        features["sepal_width"] = 3.0
        if flower_id % 11 == 0:
            features[rng.choice(MEASUREMENTS)] = rng.choice((None, NAN, INF))
        rows.append(
            {
                "flower_id": flower_id,
                **features,
                "species": (
                    flower_id % 3 if flower_id % 17 else rng.choice((None, 7, -1))
                ),
            }
        )
    return _to_arrow_table(rows, species=pa.int32())


def subscribers(_: random.Random) -> pa.Table:
    return pa.table(
        {
            "subscriber_id": ["1", "1", "", "#3", "4"],
            "padded": [" 1", "+2 ", "-3", None, "  "],
            "too_long": ["1", "2", "1234567890123456789", "4", "5"],
            "decimal": ["1.", ".5", "3", "", None],
            "one odd.value": ["1", "2", "10+", "4", "5"],
            "trailing_break": ["1\n", "2", "3", "4", "5"],
            "unused": pa.array([None, "", " ", None, None], pa.string()),
            "feedback": [
                'a, "b"\\',
                "line\r\nbreak\nand\rmore",
                "\r\n",
                '""',
                "很稳定 " * 9_000,
            ],
        }
    )


def saved_tree(rng: random.Random) -> pa.Table:
    splits = {
        "T": ("close_return", 0.0),
        "TL": ("up_day", 0.0),
        "TR": ("volume", 4_000.0),
        "TLL": ("price_position", 0.4),
        "TLLL": ("no_such_feature", 1.0),
        "TRL": ("open", None),
        "TRR": ("return_std_5", 0.02),
    }
    leaves = ("TLR", "TLLR", "TLLLL", "TLLLR", "TRLL", "TRRL", "TRRRL")
    rows = []
    for node in (*splits, *leaves):
        feature, threshold = splits.get(node, (None, None))
        probs = rng.choice(
            (
                (0.0625, 0.4375, 0.5),
                (0.4, 0.4, 0.2),
                (0.1, 0.45, 0.45),
                (0.1875, 0.75, 0.0625),
            )
        )
        rows.append(
            {"node": node, "feature": feature, "threshold": threshold}
            | dict(zip(probability_names(), probs))
        )
    return _to_arrow_table(rows)


def saved_networks(rng: random.Random) -> pa.Table:
    def sample_uniform(count: int, low: float = -1.0, high: float = 1.0) -> list[float]:
        return [rng.uniform(low, high) for _ in range(count)]

    def build_network(
        name: str, features: tuple[str, ...], widths: list[int], activations: list[str]
    ) -> dict:
        layers = [
            {
                "activation": activation,
                "weights": [sample_uniform(inputs) for _ in range(units)],
                "biases": sample_uniform(units),
                "gains": sample_uniform(units) if units > 5 else None,
                "shifts": sample_uniform(units) if units > 5 else None,
            }
            for activation, (inputs, units) in zip(
                activations, pairwise([len(features), *widths])
            )
        ]
        feature_order = rng.sample(features, len(features))
        scales = [
            rng.uniform(1, 9) * (2_000 if name in ("volume", "volume_sma_5") else 1)
            for name in feature_order
        ]
        return {
            "model": name,
            "features": feature_order,
            "means": sample_uniform(len(feature_order)),
            "scales": scales,
            "layers": layers,
        }

    return _to_arrow_table(
        [
            build_network(
                "deep", MOMENTUM.features, [12, 6, 1], ["relu", "relu", "sigmoid"]
            ),
            build_network("logistic", INTRADAY.features, [1], ["sigmoid"]),
            *[
                build_network(
                    f"flower_{activation}",
                    MEASUREMENTS,
                    [5, 3],
                    [activation, activation],
                )
                for activation in ("sigmoid", "tanh", "relu")
            ],
        ]
    )
