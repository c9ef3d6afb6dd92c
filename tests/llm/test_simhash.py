import random
from itertools import combinations

import pytest
import xxhash

from ridgeline.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(bits, radius):
    """Every fingerprint's smallest reachable one, by comparing all pairs."""
    root = {b: b for b in bits}

    def find(b):
        while root[b] != b:
            b = root[b]
        return b

    for a, b in combinations(bits, 2):
        if (a ^ b).bit_count() <= radius:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {b: find(b) for b in bits}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b C d É Ü ß", "x " * 500, "a\x0bb\x0cc\rd\te f", "v" * 70_000 + " w x y"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)
    assert simhash.fingerprint(text, block=3) == simhash.fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_any_two_numbers_within_the_radius_agree_under_a_mask(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(any(not mask >> i & 1 and all(not mask >> j & 1 for j in rest) for mask in masks)
               for i, *rest in combinations(range(64), radius))


@pytest.mark.parametrize(("radius", "compared"), [(2, 64), (2, 3), (1, 2), (3, 2)])
def test_links_give_the_groups_of_all_pairs(spark, radius, compared):
    rng = random.Random(radius)
    bits = {0, -1}
    for _ in range(12):
        b = rng.getrandbits(64)
        for _ in range(25):
            bits.add(simhash.signed(b))
            b ^= sum(1 << i for i in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
    table = spark.createDataFrame([(b,) for b in bits], "bits bigint")
    links = [tuple(r) for r in simhash.near_links(table, radius, compared).collect()]
    assert all(0 < ((a ^ b) % 2**64).bit_count() <= radius for a, b in links)
    expected = groups(sorted(b % 2**64 for b in bits), radius)
    root = {b: b for b in expected}
    for _ in range(60):
        for a, b in links:
            root[a % 2**64] = root[b % 2**64] = min(root[a % 2**64], root[b % 2**64])
    assert root == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_on_files(spark, data_root, folder):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    roots = groups(sorted(set(prints.values())), 2)
    first = {}
    for i, b in prints.items():
        first[roots[b]] = min(i, first.get(roots[b], i))
    rows = simhash.near_copy_report(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, rows)) == sorted((i, f"{b:016x}", first[roots[b]]) for i, b in prints.items())


def test_missing_ids_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", "1"), (4, "a b c", "1"), (2, "A b c", "2"), (9, None, None), (9, None, None)], "doc_id bigint, text string, bits string")
    assert sorted(r["doc_id"] for r in simhash.drop_near_copies(docs).collect()) == [2, 9, 9]
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    docs = spark.createDataFrame([(1, "a b c", 0), (2, "a b c", 0), (2, "only here d e f", 0), (None, "a b c", 0), (None, "g h i j", 0)], "doc_id bigint, text string, _dropped int")
    assert sorted((str(r["doc_id"]), r["text"]) for r in simhash.drop_near_copies(docs).collect()) == [("1", "a b c"), ("2", "only here d e f"), ("None", "g h i j")]
