import hashlib
import re

import pytest

from ridgeline.llm import exact_dedup


def test_groups_match_a_plain_dictionary(spark):
    long = "word and " * 20_000
    texts = ["a b", "a  b", "a\t\nb ", None, "", " ", "\n\n", "é", "é", "x" * 300 + "1", "x" * 300 + "2", long, long, "a b"] + ["hot copy"] * 400
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, content string").repartition(5)
    norm = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t, _ in rows}
    found = {r["doc_id"]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()}
    for i, t in norm.items():
        same = [j for j, u in norm.items() if u == t]
        assert found[i] == (min(same), len(same), i == min(same))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({min(j for j, u in norm.items() if u == t) for t in norm.values()})


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id bigint, text string")
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
    found = sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, None, 1, True)], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_on_files(spark, data_root, folder):
    docs = {r["doc_id"]: re.sub(r"[ \t-\r]+", " ", r["text"] or "") for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = exact_dedup.duplicate_report(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(docs)
    assert all(r["text_sha256"] == hashlib.sha256(docs[r["doc_id"]].encode()).hexdigest() for r in rows)
    assert sum(r["kept"] for r in rows) == len(set(docs.values()))


def test_unique_texts_stay_whatever_their_ids(spark):
    # made-up rows with missing and repeated ids, and with columns named like helper columns
    for rows, kept in (([(None, "a"), (3, "a"), (None, "b unique")], [("3", "a"), ("None", "b unique")]), ([(1, "a"), (2, "a"), (2, "only here")], [("1", "a"), ("2", "only here")])):
        docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "doc_id bigint, text string, _dropped int, dropped_id_0 int, of string")
        found = exact_dedup.drop_exact_duplicates(docs)
        assert found.columns == docs.columns and sorted((str(r["doc_id"]), r["text"]) for r in found.collect()) == kept
