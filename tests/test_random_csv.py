"""Round-trip tests for random files written by Python's ``csv`` module, read whole or in splits."""

import csv
import io
import random

from pyspark.sql.functions import col, lit

from pricebars.functions.csv_text import split_fields
from pricebars.sources.csv_files import CsvFolder, CsvLayout
from tests.comparing import assert_rows
from tests.samples import write_files

CHARACTERS = 'a1 ,,""\'\\#\té\u2028\x85\ufeff\U0001f4c8'
COLUMNS = ("x", " y", 'z,"')


def random_file(rng: random.Random) -> tuple[str, list[dict]]:
    """Return the text and records of a CSV file with a random column layout and dialect."""
    header = rng.sample([*COLUMNS, "other"], rng.randint(2, 4))
    rows = [
        [
            "".join(rng.choices(CHARACTERS, k=rng.randrange(5)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(rng.randrange(30))
    ]
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    for row in [header, *rows]:
        buffer.write(rng.choice(["", "", line_end, f" \t{line_end}"]))
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerow(row)
    text = buffer.getvalue().removesuffix(rng.choice(["", line_end]))
    return text, [dict(zip(header, row)) for row in rows]


def test_random_csv_files_round_trip(spark, tmp_path, either_limits):
    rng = random.Random(11)
    files = {
        f"f{n}{rng.choice(' #%+=&?[]{}*é')}.csv": random_file(rng) for n in range(200)
    }
    folder = write_files(tmp_path, {name: text for name, (text, _) in files.items()})

    layout = CsvLayout(dict(zip("xyz", zip(COLUMNS))), lambda header: lit(True))
    parsed_df = layout.bind(
        CsvFolder(spark, folder).records(layout), split_fields(col("line"))
    )
    expected = [
        (name, *(record.get(column) or None for column in COLUMNS))
        for name, (_, records) in files.items()
        for record in records
    ]
    assert_rows(parsed_df.drop("line", "line_id"), expected)
