"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import create_map, lit

from pageloom.storage import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = {
    "en": "th er on an re ed nd ing wh sh ly".split(),
    "de": "sch ung ein ich ü ö ß ge ver tz pf".split(),
    "es": "ción ñ os as ado ll rr ía que bo mi".split(),
}
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row key place tie leader digest merit winner size count block found matches label draw times data
    fingerprint component_id origin run serial position start column_0 axis_0 canonical probe _block""".split()


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*row, "en", "web")[:4] if len(row) != 3 else (*row, "web") for row in rows
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_local_df(spark, rows_with_length, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def make_edge_case_documents():
    """Return typical rows plus nulls in each column, empty and very long texts, ties, and duplicate rows and IDs."""
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(n, 30 + 7 * n, languages[n % 3]),
            languages[n % 3],
            f"site{n % 4}",
        )
        for n in range(40)
    ]
    return rows + [
        rows[0],
        rows[0],
        (100, rows[1][1], None, None),
        (101, rows[2][1].replace(" ", " \t"), "es", "site0"),
        (3, generate_text("same id", 80), "en", "site1"),
        (None, rows[4][1], "de", "site0"),
        (None, generate_text("no id", 60), "en", None),
        (None, generate_text("no id either", 70), "en", "site2"),
        (102, None, "en", "site1"),
        (103, "", "de", "site2"),
        (104, " \n\x0b", "es", "blank"),
        (105, "12 + 34 = 46", "en", "site3"),
        (106, "😀 ther onan \x00", "en", "site3"),
        (-7, generate_text("long", 60_000), "en", "site3"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "dotted.name": lit(1), "tags": create_map(lit("k"), lit("v"))}
    )


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()
