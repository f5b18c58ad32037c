import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from starkiln.errors import BadDataError, JobError, MissingInputError
from starkiln.llm.perfect_hash import PerfectHash
from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.token_store import TokenStore, stored_tokens
from starkiln.sources.scratch import create_small_df
from starkiln.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(size)
    )
    assert 8 * len(serialized) < 4 * size + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(BadDataError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_edge_case_rows_round_trip_and_are_stored_in_key_order(
    spark, tmp_path, word_bpe, like_a_cluster
):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(seed, seed)) for seed in range(30)
    ]
    TokenStore.write(
        documents(spark, rows),
        str(tmp_path / "a store"),
        word_bpe,
        end_id=1,
        keys_per_part=2,
    )
    store = TokenStore.open(str(tmp_path / "a store"))
    fetched = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched]

    expected = zip(
        rows, reference_token_ids(word_bpe, [row[1] for row in rows]), strict=True
    )
    assert Counter(
        (row.doc_id, *ids) for row, ids in zip(fetched, ids_per_doc)
    ) == Counter((row[0], *ids, 1) for row, ids in expected)
    assert [row.doc_id for row in fetched] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in fetched] == list(
        accumulate(map(len, ids_per_doc[:-1]), initial=0)
    )
    assert [store.get(row.doc_id, row.copy).tolist() for row in fetched] == ids_per_doc
    shard_bytes = b"".join(
        path.read_bytes()
        for path in sorted((tmp_path / "a store" / "shards").iterdir())
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for ids in ids_per_doc for token in ids
    ]


def test_fingerprints_reject_unknown_keys(spark, tmp_path, word_bpe):
    docs = documents(spark, [(doc_id, "word") for doc_id in range(50)])
    store = TokenStore.write(docs, str(tmp_path), word_bpe, end_id=70_000)
    assert store.get(3)[-1] == 70_000
    assert all(
        store.get(*key) is None
        for key in [(3, 1), (None, 0), *((doc_id, 0) for doc_id in range(50, 500))]
    )
    lookup_keys_df = create_small_df(
        spark, [(3, 0), (3, 0), (40, 0), (77, 0), (3, 1)], "doc_id bigint, copy bigint"
    )
    assert sorted(row.doc_id for row in store.fetch(lookup_keys_df).collect()) == [
        3,
        3,
        40,
    ]
    with pytest.raises(JobError, match="not empty"):
        TokenStore.write(docs, str(tmp_path), word_bpe, end_id=1)


def test_distinguishes_empty_store_from_incomplete_store(spark, tmp_path, word_bpe):
    with pytest.raises(MissingInputError):
        TokenStore.open(str(tmp_path))
    store = TokenStore.write(documents(spark, []), str(tmp_path), word_bpe, end_id=1)
    assert store.get(1) is None
    assert store.fetch(store.keys(spark)).count() == 0


def test_corpus_round_trip(spark, small_dir, word_bpe):
    docs = DOCUMENTS.read(spark, small_dir).orderBy("doc_id").collect()
    ids_per_doc = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(word_bpe, [row.text for row in docs])
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(docs, starts, ids_per_doc)
    ]
    assert sorted(map(tuple, stored_tokens(spark, small_dir).collect())) == expected


def test_skewed_duplicates_are_spread_across_shards(spark, tmp_path):
    docs = spark.range(0, 4000, 1, 8).selectExpr(
        "id * (id % 2) AS doc_id", "'a few words' AS text"
    )
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "8"}):
        store = TokenStore.write(
            docs, f"{tmp_path}/store", Vocabulary.load("word_bpe_49k.json"), end_id=1
        )
    sizes = [shard.stat().st_size for shard in tmp_path.glob("store/shards/*.bin")]
    assert max(sizes) < sum(sizes) / 3
    fetched = store.fetch(store.keys(spark)).orderBy("doc_id", "copy").collect()
    assert [row.start for row in fetched] == list(range(0, 4 * 4000, 4))
