"""Corpus builders and assertion helpers. All texts in this directory are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key fields node rest digit row queue before lines removed path tokens place tie component "
    "_salt _slice c0 shard slot keep_id kept epoch score predicted ids decoded sketch secrets "
    "fingerprint lang_pred removed_lines odd.name"
).split()


def random_text(seed, num_words, vocab_size=5000, per_line=12):
    """Generate seeded random text with `per_line` words per line."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, duplicate rows and IDs, and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, random_text(4, 60)),
        (4, random_text(4, 60)),
        (5, random_text(5, 60)),
        (5, random_text(6, 60)),
        (None, random_text(7, 60)),
        (None, random_text(5, 60)),
        (None, None),
        (-(2**63), "Ünï\xa0cödé 🙂 \x00 ▁ 漢字"),
        (2**63 - 1, random_text(8, 150_000)),
    ]


def corpus(spark, rows, **extra_columns):
    """Create a multi-partition DataFrame from (doc_id, text) pairs and extra string columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def corpus_with_conflicting_columns(spark, rows, **extra_columns):
    """Create a corpus with extra columns whose names collide with those the operators use."""
    return corpus(
        spark,
        rows,
        **{name: ["mine"] * len(rows) for name in CONFLICTING_COLUMNS},
        **extra_columns,
    )


def row_multiset(rows, *columns):
    """Collect the given DataFrame columns as a multiset of tuples."""
    return Counter(map(tuple, rows.select(*columns).collect()))


def assert_native(rows):
    """Assert that the physical plan runs no Python on executors and uses only equi-joins."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "Python|InPandas|InArrow|ExistingRDD|Cartesian|NestedLoop", plan
    )
