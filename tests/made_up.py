"""Builders for small edge-case test tables. All reviews, lines and scores are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schema import FEED_SCHEMA, REVIEW_SCHEMA, SCORE_LOG_SCHEMA

HEADER = "\t".join(REVIEW_SCHEMA.names)
SWAPPED_HEADER = HEADER.replace(
    "star_rating\thelpful_votes", "helpful_votes\tstar_rating"
)
START = datetime(2024, 2, 28, tzinfo=timezone.utc)

SCHEMAS = {
    "reviews": to_arrow_schema(REVIEW_SCHEMA),
    "review_feed": to_arrow_schema(FEED_SCHEMA),
    "score_log": to_arrow_schema(SCORE_LOG_SCHEMA),
    "saved_model": pa.schema(
        {"feature": pa.string(), "idf": pa.float64(), "weight": pa.float64()}
    ),
    "landing_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
    ),
    "json_lines": pa.schema({"line_id": pa.int64(), "line": pa.string()}),
}

_GOOD_WORDS = ["great", "love", "sturdy", "perfect", "bargain"]
_BAD_WORDS = ["poor", "broke", "flimsy", "returned", "waste"]
_NEUTRAL_WORDS = [
    "the",
    "it",
    "a",
    "fit",
    "colour",
    "arrived",
    "on",
    "Tuesday",
    "size_10",
    "2x",
]

# U+FF5E comes before the emoji in code point order, and after it in UTF-16 order.
_EDGE_CASE_TEXT = [
    *[
        None,
        "",
        " ",
        "\t\n",
        " a  b ",
        "a\x0bb\x0cc\rd",
        "N/A",
        "NaN",
        "日本語",
        "naïve CAFÉ 😀",
    ],
    *[
        "～",
        "😀",
        "Kelvin İs",
        "a\x00b",
        '"quoted"',
        "0123456789",
        "0123456789x",
        "<br />",
    ],
]
_EDGE_CASE_VALUES = {
    "review_id": [0, -7, 5, 5, 5, 2**63 - 1],
    "customer_id": [None, -1],
    "product_id": [None, "", "p0", "P0 "],
    "product_category": [
        None,
        "",
        "Toys ",
        "toys",
        "a=b",
        "__unknown",
        "～",
        "😀",
        "a/b.c`",
    ],
    "star_rating": [None, None, 0, -1, 10],
    "helpful_votes": [None, -3, 50],
    "total_votes": [None, -1, 2**31 - 1],
    "vine": [None, "", "y"],
    "verified_purchase": [None, " Y"],
    "review_headline": _EDGE_CASE_TEXT,
    "review_body": [*_EDGE_CASE_TEXT, "very long " * 4_000 + "ending"],
    "review_date": [
        *[
            None,
            "",
            "2015-02-30",
            "2015-8-3",
            "2015-08-29 10:00:00",
            " 2015-08-29",
            "2015-08-29\n",
        ],
        *[
            "0000-01-01",
            "1582-10-10",
            "1970-01-01",
            "1999-12-31",
            "2000-01-01",
            "2016-02-29",
        ],
        *["9999-12-31", "08/29/2015", "unknown"],
    ],
}


def make_review(**values) -> dict:
    """Build a review record, overriding the defaults with ``values``."""
    return {
        "review_id": 1,
        "marketplace": "US",
        "customer_id": 170_000_000_001,
        "product_id": "P0",
        "product_parent": 5_000_000_000,
        "product_title": "Kettle",
        "product_category": "Kitchen",
        "star_rating": 5,
        "helpful_votes": 1,
        "total_votes": 2,
        "vine": "N",
        "verified_purchase": "Y",
        "review_headline": "Nice",
        "review_body": "great fit",
        "review_date": "2015-08-29",
    } | values


def make_delivery(
    delivery_id: int, hours: float | None, late_hours: float = 0, **values
) -> dict:
    """Build a feed record submitted ``hours`` after ``START``; None gives a null ``submitted_at``."""
    return {
        "delivery_id": delivery_id,
        "submitted_at": None if hours is None else START + timedelta(hours=hours),
        "received_at": START + timedelta(hours=(hours or 0) + late_hours),
        **make_review(**values),
    }


def make_tsv_line(**values) -> str:
    return "\t".join(
        "" if value is None else str(value) for value in make_review(**values).values()
    )


def write_tsv(path: Path, lines: Iterable[str]) -> str:
    """Write a TSV landing file with a header row and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [HEADER, *lines]), encoding="utf-8")
    return str(path)


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = REVIEW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_learnable_reviews(count: int, seed: int = 1) -> list[dict]:
    """Generate valid reviews whose text sentiment correlates with the star rating."""
    rng, reviews = random.Random(seed), []
    for i in range(count):
        rating = rng.choice([1, 2, 3, 4, 4, 5, 5, 5])
        sentiment_pools = (
            [_GOOD_WORDS, _BAD_WORDS] if rating >= 4 else [_BAD_WORDS, _GOOD_WORDS]
        )
        word_pools = rng.choices(
            [*sentiment_pools, _NEUTRAL_WORDS], [4, 1, 5], k=rng.randint(3, 14)
        )
        votes = rng.choice([0, 0, 0, 1, 2, 9])
        reviews.append(
            make_review(
                review_id=100_000_000_000 + 3 * i,
                customer_id=170_000_000_000 + rng.randrange(1_000),
                product_id=f"P{rng.choice([0, 0, 0, 1, 2, 3, 4, 5])}",
                product_category=rng.choice(["Kitchen", "Kitchen", "Toys", "Garden"]),
                star_rating=rating,
                helpful_votes=rng.randint(0, votes),
                total_votes=votes,
                vine=rng.choice("NNNNY"),
                verified_purchase=rng.choice("YYN"),
                review_body=" ".join(rng.choice(pool) for pool in word_pools),
                review_date=f"{rng.randint(1998, 2004)}-0{rng.randint(1, 3)}-1{rng.randint(0, 9)}",
            )
        )
    return reviews


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all test tables with nulls, duplicates, ties, boundary values and malformed lines."""
    rng = random.Random(7)
    reviews = _make_edge_case_reviews(rng, 400)
    return {
        "reviews": reviews + reviews[:12],
        "review_feed": _make_edge_case_feed(rng),
        "score_log": _make_edge_case_scores(rng, reviews),
        "saved_model": _make_incomplete_model(rng),
        "landing_lines": _make_edge_case_landing_lines(),
        "json_lines": _make_edge_case_json_lines(reviews),
    }


def _make_edge_case_reviews(rng: random.Random, count: int) -> list[dict]:
    reviews = make_learnable_reviews(count, rng.randrange(1_000))
    for column, values in _EDGE_CASE_VALUES.items():
        for row, value in zip(
            rng.sample(reviews, 2 * len(values)), values * 2, strict=True
        ):
            row[column] = value
    return reviews


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    feed = []
    for i, row in enumerate(_make_edge_case_reviews(rng, 200)):
        row["review_id"] = rng.choice([row["review_id"], 5, -7, 900 + i // 4])
        row["product_category"] = "Drones" if i % 17 == 0 else row["product_category"]
        hours = rng.choice([None, 0, 0, 23.99, 24, 30, 70])
        feed.append(
            make_delivery(1_000 - i, hours, rng.choice([0, 0, 0.5, 200]), **row)
        )
    return feed + [row | {"delivery_id": 2_000 + n} for n, row in enumerate(feed[:15])]


def _make_edge_case_scores(rng: random.Random, reviews: list[dict]) -> list[dict]:
    edge_scores = [
        None,
        float("nan"),
        float("inf"),
        -0.1,
        1.1,
        0.0,
        1.0,
        0.5,
        0.0005,
        0.9995,
        1e-300,
    ]
    classifiers = {
        "noisy": lambda row: rng.choice(
            [rng.choice(edge_scores), rng.random(), round(rng.random(), 1)]
        ),
        "constant": lambda row: 0.7,
        "timid": lambda row: rng.random() / 2,
        "inverted": lambda row: 0.1 if (row["star_rating"] or 0) >= 4 else 0.9,
        "positives only": lambda row: (
            rng.random() if (row["star_rating"] or 0) >= 4 else None
        ),
        "negatives only": lambda row: (
            None if (row["star_rating"] or 0) >= 4 else rng.random()
        ),
        "": lambda row: float("nan"),
    }
    return [
        {
            "review_id": rng.choice([row["review_id"]] * 9 + [404]),
            "model_name": name,
            "product_category": row["product_category"],
            "star_rating": row["star_rating"],
            "probability": score_fn(row),
            "scored_at": rng.choice(
                [None, *(START + timedelta(hours=h) for h in (0, 23.99, 24))]
            ),
        }
        for name, score_fn in classifiers.items()
        for row in rng.choices(reviews, k=250)
    ]


def _make_incomplete_model(rng: random.Random) -> list[dict]:
    """Build a model table missing the word count, one unknown-category feature and ~10% of buckets."""
    named_features = [
        *[
            "intercept",
            "total_votes",
            "vine=Y",
            "vine=",
            "verified_purchase:unknown",
            "colour=red",
        ],
        *[
            f"product_category{suffix}"
            for suffix in ("=Toys", "=a=b", "=😀", "=Film", ":unknown")
        ],
    ]
    return [
        {"feature": name, "weight": rng.uniform(-1, 1)} for name in named_features
    ] + [
        {
            "feature": f"bucket_{n}",
            "idf": rng.choice([None, 0, 1.5, 2, 3]),
            "weight": weight,
        }
        for n in range(8_200)
        if (weight := rng.choice([None, 0, 0.25, -0.25, *[rng.uniform(-1, 1)] * 6]))
        is not None
    ]


def _make_edge_case_landing_lines() -> list[dict]:
    raw_ratings = [
        "+4",
        "-0",
        "007",
        " 4",
        "4 ",
        "4.0",
        "4.",
        ".5",
        "1e3",
        "1,204",
        "five",
        "NA",
        "٤",
    ]
    int_boundaries = [2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, 2**63]
    quoting_cases = [
        '"whole"',
        '"with\ttab"',
        '"a\tb" more',
        '"open',
        '"',
        '""',
        '"a""b"',
        '14" x',
        "\\",
    ]
    files = {
        "plain.tsv": [make_tsv_line(**row) for row in make_learnable_reviews(90)],
        "numbers.tsv": [
            *[make_tsv_line(star_rating=value) for value in raw_ratings],
            *[
                make_tsv_line(total_votes=value, review_id=value)
                for value in int_boundaries
            ],
            *[make_tsv_line(helpful_votes=value) for value in int_boundaries[:3]],
        ],
        "text and+signs 100%.tsv": [
            *[
                make_tsv_line(review_headline=text, review_date="2015-02-30")
                for text in quoting_cases
            ],
            *[
                make_tsv_line(review_body=text)
                for text in (None, "N/A", "none", "日本語", "a b")
            ],
            make_tsv_line(review_id='"12"', review_date='"2015-08-29"'),
        ],
        "shapes.tsv": [
            *[
                "",
                " ",
                "\t" * 14,
                "\t" * 20,
                HEADER,
                HEADER + "\t",
                HEADER.upper(),
                "7",
                " ",
            ],
            *[
                make_tsv_line() + "\t",
                make_tsv_line() + "\tx\ty",
                make_tsv_line().rpartition("\t")[0],
                make_tsv_line(),
            ],
        ],
        "only_long.tsv": [make_tsv_line() + "\tsurplus"],
        "only_dropped.tsv": [make_tsv_line(star_rating=None)],
        "only_header.tsv": [],
    }
    lines = [(name, line) for name, body in files.items() for line in [HEADER, *body]]
    return [
        {"line_id": n, "file_name": name, "line": line}
        for n, (name, line) in enumerate(lines)
    ]


def _make_edge_case_json_lines(reviews: list[dict]) -> list[dict]:
    valid_json = json.dumps(make_review())
    edge_values = ["5", 4.5, 5.0, True, None, [5], {"stars": 5}, 2**31, -(2**31), 2**70]
    lines = [
        *[json.dumps(row, ensure_ascii=n % 2 == 0) for n, row in enumerate(reviews)],
        *[
            json.dumps(make_review(star_rating=value, review_id=value))
            for value in edge_values
        ],
        *[
            json.dumps(make_review(vine=value))
            for value in (7, 1.5, False, [1, "é"], {"a": None})
        ],
        *[
            "{}",
            ' {"Review_id": 3, "photos": [{"review_id": 4}]} ',
            "",
            " ",
            "null",
            "5",
            '"text"',
        ],
        *[
            valid_json[:-1],
            valid_json[:40],
            f"[{valid_json}]",
            valid_json * 2,
            f"{valid_json},",
            f"{valid_json} x",
            "not json",
        ],
        *[
            f"{valid_json}]",
            f"{valid_json},{valid_json}]",
            "{'review_id': 1}",
            '{"review_id": 01}',
        ],
    ]
    return [{"line_id": n, "line": line} for n, line in enumerate(lines)]
