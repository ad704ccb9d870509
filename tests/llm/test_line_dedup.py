"""Tests for line deduplication against a pure-Python reference, using synthetic text."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from pricebars.llm import queries
from pricebars.llm.line_dedup import LineIndex, drop_common_lines, drop_seen_lines
from pricebars.llm.rows import digest
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.samples import write_files

FOOTER = "Twenty code points \xc9"


def brute_force(rows, min_documents=3):
    def normalise_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= min_documents
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted_tuples(result)


def collect_result(df):
    return sorted_tuples(df.select("doc_id", "text", "n_lines", "n_dropped"))


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (4, 3), (10, 5)])
def test_result_is_independent_of_batch_count(
    spark, scaled_down, batches, min_documents
):
    rng = random.Random(1)
    line_pool = [random_text(rng, rng.randint(1, 6)) for _ in range(300)] + [
        FOOTER
    ] * 150
    formatters = [str, str, str.upper, " \t{}\r".format, "\xa0{}".format]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(formatters)(line)
                for line in rng.choices(line_pool, k=doc_id % 12)
            ),
        )
        for doc_id in rng.sample(range(-500, 500), 300)
    ]
    result_df = drop_common_lines(
        documents(spark, rows), batches=batches, min_documents=min_documents
    )
    assert collect_result(result_df) == brute_force(rows, min_documents)


def test_handles_edge_case_rows(spark):
    short_line = FOOTER[1:]
    rare_line = "held by only two documents"
    long_text = "\n".join([FOOTER, "own"] * 100_000)
    rows = [
        (0, None),
        (1, ""),
        (2, f" {FOOTER.upper()}\r\n{short_line}\n{rare_line}\n\n{FOOTER.lower()}\n"),
        *[(3, f"{rare_line}\n{FOOTER}\n{short_line}")] * 2,
        (3, FOOTER),
        (4, long_text),
        (None, f"{FOOTER}\n{short_line}"),
        ((1 << 63) - 1, f"{FOOTER}\n{FOOTER}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "hash", "lines", "dropped", "n_lines", "n_dropped"
    )
    result_df = drop_common_lines(docs)
    assert result_df.columns == docs.columns
    actual = collect_result(result_df)
    assert actual == brute_force(rows)
    assert (2, f"{short_line}\n{rare_line}\n\n{FOOTER.lower()}\n", 6, 1) in actual


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def make_line_hashes(spark, start, end, doc_id):
    line_hash = digest(col("id").cast("string")).alias("hash")
    return spark.range(start, end).select(
        line_hash, lit(doc_id).cast("bigint").alias("holder")
    )


def test_index_compacts_full_levels_without_duplicates(spark, tmp_path):
    run_batch_counts = []
    for batch_id in range(5):
        index = LineIndex(spark, str(tmp_path), fanout=2)
        index.add(make_line_hashes(spark, 10 * batch_id, 10 * batch_id + 15, batch_id))
        run_batch_counts.append([run.batches for run in index.runs()])
    assert run_batch_counts == [[1], [2], [2, 1], [4], [4, 1]]
    stored_df = spark.read.parquet(*(run.path for run in index.runs()))
    assert sorted_tuples(stored_df.groupBy("holder").count()) == [
        (0, 15),
        *((n, 10) for n in range(1, 5)),
    ]
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]


def test_sort_merge_join_does_not_shuffle_bucketed_runs(
    spark, tmp_path, monkeypatch, capsys
):
    index = LineIndex(spark, str(tmp_path), fanout=4)
    for batch_id in range(2):
        index.add(make_line_hashes(spark, 0, 20 + batch_id, batch_id))
    original_write = index._write
    monkeypatch.setattr(
        index, "_write", lambda df, *args: df.explain() or original_write(df, *args)
    )
    index.add(make_line_hashes(spark, 0, 30, 2))
    plan = capsys.readouterr().out
    assert (
        len(re.findall("SortMergeJoin .*LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert plan.count("Exchange") == 1

    index.first_holders(make_line_hashes(spark, 0, 30, 2)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Bucketed: true")
        == plan.count("Exchange")
        == plan.count("Range (")
        == 3
    )


def test_persistent_index_tolerates_replays_and_partial_writes(spark, tmp_path):
    def deduplicate_batch(*rows):
        result_df = drop_seen_lines(
            documents(spark, rows), LineIndex(spark, f"{tmp_path}/it's a b")
        )
        return sorted_tuples(result_df.select("doc_id", "text"))

    new_line = "a line that only comes later"
    assert deduplicate_batch((1, FOOTER), (2, f"a\n{FOOTER}")) == [
        (1, ""),
        (2, f"a\n{FOOTER}"),
    ]
    write_files(
        tmp_path,
        {"it's a b/batches-1-1-buckets-8-0f/part-0.parquet": "torn for the test"},
    )
    for _ in range(2):
        assert deduplicate_batch((9, f"{FOOTER}\n{new_line}")) == [(9, new_line)]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.DEDUPLICATED_LINES_SQL, sample_dir)
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)
