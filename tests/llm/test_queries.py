"""Named corpus queries on the smallest sample dataset, checked against pure Python reference implementations."""

import hashlib
import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest

from airwarden.llm import queries
from tests.llm import plain
from tests.llm.corpus import min_component_ids


@pytest.fixture(scope="module")
def data_dir(test_data):
    return test_data / "sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(plain.rows(data_dir, "documents", "doc_id", "text"))


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = [plain.simhash(text) for text in texts.values()]
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    groups = min_component_ids(
        list(texts),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )
    expected = zip(
        texts, (f"{value:016x}" for value in fingerprints), groups, strict=True
    )
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == sorted(expected)


def test_embedding_groups(spark, data_dir):
    ids, vectors = zip(
        *plain.rows(data_dir, "embeddings", "vec_id", "embedding"), strict=True
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    groups = min_component_ids(ids, np.argwhere(adjacency))
    expected = [
        (n, row.sum() - 1, group, n == group)
        for n, row, group in zip(ids, adjacency, groups, strict=True)
    ]
    assert sorted(queries.embedding_groups(spark, data_dir).collect()) == sorted(
        expected
    )


def test_benchmark_overlap(spark, data_dir, texts):
    items = plain.rows(data_dir, "benchmark", "item_id", "text")
    overlap_by_doc = {
        doc_id: plain.findings(text, items) for doc_id, text in texts.items()
    }
    assert sorted(queries.benchmark_overlap(spark, data_dir).collect()) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            is_contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, is_contaminated) in sorted(
            overlap_by_doc.items()
        )
    ]


def test_dedup_leaves_no_shared_passage_over_fifty_words(spark, data_dir, texts):
    def count_shared_ngrams(texts_by_id):
        doc_ids_by_ngram = defaultdict(set)
        for doc_id, words in zip(
            texts_by_id, map(plain.words_of, texts_by_id.values()), strict=True
        ):
            for start in range(len(words) - 50):
                doc_ids_by_ngram[hash(tuple(words[start : start + 51]))].add(doc_id)
        return sum(len(doc_ids) > 1 for doc_ids in doc_ids_by_ngram.values())

    deduplicated = dict(
        queries.texts_without_repeats(spark, data_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert (
        deduplicated.keys() == texts.keys()
        and count_shared_ngrams(texts) > count_shared_ngrams(deduplicated) == 0
    )


def test_archived_pages(spark, data_dir):
    payloads = {
        n: (html or "").encode()
        for n, html in sorted(plain.rows(data_dir, "pages", "page_id", "html"))
    }
    originals = {payload: n for n, payload in payloads.items() if len(payload) >= 1_000}
    expected = []
    for n, payload in payloads.items():
        record = (
            ("response", None)
            if originals.get(payload, n) == n
            else ("revisit", originals[payload])
        )
        expected.append((n, len(payload), hashlib.sha1(payload).hexdigest(), *record))
    assert (
        sorted(queries.archived_pages(spark, data_dir).drop("url").collect())
        == expected
    )


def test_source_mix_cutoffs_match_sequential_scan_in_key_order(spark, data_dir, texts):
    docs = queries.read_table(spark, data_dir, "documents")
    keys = dict(docs.select("doc_id", queries.plan_standard_mix(docs).key).collect())
    rows = sorted(
        queries.source_mix(spark, data_dir).collect(), key=lambda row: keys[row.doc_id]
    )
    remaining_budget = {row.source: round(row.target) % row.source_size for row in rows}
    for row in rows:
        partial_epoch_words = min(remaining_budget[row.source], row.size)
        remaining_budget[row.source] -= partial_epoch_words
        assert row.size == len(plain.words_of(texts[row.doc_id]))
        assert (
            row.taken
            == round(row.target) // row.source_size * row.size + partial_epoch_words
        )
    assert len(rows) == len(texts)


def test_packed_documents(spark, data_dir, texts):
    packed = queries.packed_documents(spark, data_dir).collect()
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc_id, text in sorted(texts.items())
        for ids in [np.array(plain.token_ids("word_bpe_49k.json", text), "<u4")]
        for start in range(0, len(ids), 4096)
    ]
    assert sorted(row[:5] for row in packed) == expected
    assert len({row.sequence_id for row in packed}) <= plain.best_fit_decreasing(
        [row[3] for row in expected], 4096
    )
