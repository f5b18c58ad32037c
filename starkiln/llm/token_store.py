"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

A store directory contains:

- ``shards/<n>.bin``: raw little-endian token ids. Documents are sorted by id across the numbered shards.
- ``index/<n>.bin``: one hash partition of the index, holding its perfect hash function and then one slot per key.
- ``keys/``: the keys as Parquet, since the index holds only their fingerprints.
- ``store.json``: the manifest, with the build id, token id dtype and number of index partitions. It is written last.

A key is a ``doc_id`` and a ``copy`` number, which is 0 unless several rows have that id.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.errors import MissingInputError
from starkiln.llm.arrays import TextBatch, sizes_to_offsets, to_binary_array
from starkiln.llm.binary_files import prepare_output_dir, create_file, open_file
from starkiln.llm.perfect_hash import PerfectHash
from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.tasks import (
    Batches,
    Columns,
    split_batch_by_size,
    map_batches,
    map_groups,
    split_text_batches,
)
from starkiln.llm.tokenizing import TOKENIZER_BATCH_BYTES, Vocabulary
from starkiln.operators.numbering import add_running_total
from starkiln.sources.files import SharedPath
from starkiln.sources.scratch import (
    materialize,
    releasing_shuffles,
    scratch_scope,
    create_scratch_dir,
)

# ``offset`` is a document's token offset within its shard; ``start`` is its token offset within the whole store.
_SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("n_tokens", "<u4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)
_LOCATION_FIELDS = list(_SLOT_DTYPE.names[1:])
_READ_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A handle to a completed store. It holds no SparkSession, so it can be passed to a task or a training process."""

    folder: str
    build: str
    id_type: str
    index_parts: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        end_id: int,
        keys_per_part: int = 1 << 16,
    ) -> Self:
        """Tokenize each row's full text, append ``end_id``, and write the store to a new directory.

        Null or empty text is stored as just ``end_id``. Rows with the same id are stored as consecutive copies, and
        null ids sort last. Other columns are ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        folder = prepare_output_dir(spark, folder)
        id_type = "<u2" if max(vocabulary.largest_id(), end_id) < 1 << 16 else "<u4"
        with scratch_scope(), releasing_shuffles(spark):
            locations = materialize(
                _write_shards(docs, folder, vocabulary, end_id, id_type)
            )
            entries = materialize(_index_entries(locations))
            store = cls(
                folder, uuid.uuid4().hex, id_type, entries.count() // keys_per_part + 1
            )
            store._write_index(entries)
            entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
        manifest = json.dumps(
            {"build": store.build, "id_type": id_type, "index_parts": store.index_parts}
        )
        SharedPath(spark, f"{folder}/store.json").write_text(manifest)
        return store

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open a store from an absolute path or fully qualified URI. Does not require Spark."""
        try:
            with open_file(f"{folder}/store.json") as stream:
                return cls(folder, **json.loads(stream.read()))
        except FileNotFoundError as error:
            raise MissingInputError(
                f"There is no finished token store at {folder}."
            ) from error

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes one slot read and one shard read at any store size."""
        digest = hashlib.md5(
            ":".join(
                str(value) for value in (copy, doc_id) if value is not None
            ).encode()
        ).digest()
        part = int.from_bytes(digest[:4]) % self.index_parts
        matches, slots = self._find(part, np.frombuffer(digest, "<u8").reshape(1, 2))
        return (
            self._read(
                *(int(slots[name][0]) for name in ("shard", "offset", "n_tokens"))
            )
            if len(matches)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("doc_id bigint, copy bigint").parquet(
            f"{self.folder}/keys"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) for each key, skipping missing keys."""
        hashed_keys = (
            self._hashed(keys.select("doc_id", "copy"))
            .repartition("part")
            .sortWithinPartitions("part")
        )
        locations = map_batches(
            hashed_keys,
            self._locate,
            ", ".join(
                f"{name} bigint" for name in ("doc_id", "copy", *_LOCATION_FIELDS)
            ),
        )
        sorted_locations = locations.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        schema = "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(sorted_locations, self._read_payloads, schema)

    def _hashed(self, keys: DataFrame) -> DataFrame:
        digest = F.md5(F.concat_ws(":", "copy", "doc_id"))
        part = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % self.index_parts
        )
        return keys.withColumns({"digest": F.unhex(digest), "part": part})

    def _write_index(self, entries: DataFrame) -> None:
        def write_partition(group: pa.Table) -> Columns:
            part = group["part"][0].as_py()
            part_entries = group.drop_null()
            keys = _key_hashes(part_entries["digest"].combine_chunks())
            perfect_hash = PerfectHash.build(keys)
            slots = np.zeros(len(keys), _SLOT_DTYPE)
            slot_indices = perfect_hash.slots(keys)
            slots["fingerprint"][slot_indices] = keys[:, 1]
            for name in _LOCATION_FIELDS:
                slots[name][slot_indices] = part_entries[name].to_numpy()
            with create_file(f"{self.folder}/index/{part:06d}.bin") as stream:
                stream.write(perfect_hash.to_bytes() + slots.tobytes())
            return [[len(keys)]]

        # Add a placeholder row per index partition so that empty partitions also get a file.
        placeholders = entries.sparkSession.range(self.index_parts).toDF("part")
        index_rows = (
            self._hashed(entries)
            .select("part", "digest", *_LOCATION_FIELDS)
            .unionByName(placeholders, allowMissingColumns=True)
        )
        map_groups(index_rows, ["part"], write_partition, "keys bigint").write.format(
            "noop"
        ).mode("append").save()

    def _find(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in this index partition, and their slots."""
        index_path = f"{self.folder}/index/{part:06d}.bin"
        perfect_hash, slots_offset = _load_perfect_hash(index_path, self.build)
        slot_indices = perfect_hash.slots(keys)
        candidates = np.flatnonzero(slot_indices >= 0)
        if not len(candidates):
            return candidates, np.zeros(0, _SLOT_DTYPE)
        first = int(slot_indices[candidates].min())
        last = int(slot_indices[candidates].max())
        with open_file(index_path) as stream:
            slot_bytes = stream.read_at(
                (last - first + 1) * _SLOT_DTYPE.itemsize,
                slots_offset + first * _SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(slot_bytes, _SLOT_DTYPE)[slot_indices[candidates] - first]
        is_match = slots["fingerprint"] == keys[candidates, 1]
        return candidates[is_match], slots[is_match]

    def _locate(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for keys in _split_at_breaks(batch, np.diff(batch["part"].to_numpy()) != 0):
                matches, slots = self._find(
                    keys["part"][0].as_py(), _key_hashes(keys["digest"])
                )
                yield keys["doc_id"].take(matches), keys["copy"].take(matches), *(
                    slots[name].copy() for name in _LOCATION_FIELDS
                )

    def _read_payloads(self, batches: Batches) -> Iterator[Columns]:
        """Read each document's token ids, coalescing reads of contiguous documents."""
        for batch in batches:
            shards, offsets, sizes = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            for run in _split_at_breaks(
                batch, (np.diff(shards) != 0) | (np.diff(offsets) != sizes[:-1])
            ):
                for chunk in split_batch_by_size(
                    run, run["n_tokens"].to_numpy(), _READ_BATCH_TOKENS
                ):
                    doc_offsets = sizes_to_offsets(chunk["n_tokens"].to_numpy())
                    ids = self._read(
                        chunk["shard"][0].as_py(),
                        chunk["offset"][0].as_py(),
                        int(doc_offsets[-1]),
                    )
                    yield *chunk.select(
                        ["doc_id", "copy", "start", "n_tokens"]
                    ), to_binary_array(ids.astype("<u4"), doc_offsets)

    def _read(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with open_file(_shard_path(self.folder, shard)) as stream:
            return np.frombuffer(
                stream.read_at(n_tokens * itemsize, offset * itemsize),
                self.id_type,
                n_tokens,
            )


def _write_shards(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per ``doc_id`` range. Task retries are idempotent: they write the same bytes to the same path."""

    def write_shard(batches: Batches) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with create_file(_shard_path(folder, shard)) as stream:
            for batch in split_text_batches(batches, TOKENIZER_BATCH_BYTES):
                ids, offsets = vocabulary.encode(batch["text"], end_id)
                stream.write(ids.astype(id_type))
                yield batch["doc_id"], np.full(len(batch), shard), np.diff(
                    offsets
                ), tokens_written + offsets[:-1]
                tokens_written += len(ids)

    # Break ties by source partition so that a large group of duplicate rows can span several shards.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("origin")
    )
    texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    return map_batches(
        texts,
        write_shard,
        "doc_id bigint, shard bigint, n_tokens bigint, offset bigint",
    )


def _index_entries(locations: DataFrame) -> DataFrame:
    """Add each document's copy number and global token offset. The unpartitioned window has only one row per shard."""
    shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_starts = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("start"),
    )
    entries = add_running_total(
        locations, ["shard", "offset"], F.lit(1), "copy", by=["doc_id"]
    )
    return entries.join(shard_starts, "shard").withColumn(
        "start", F.col("start") + F.col("offset")
    )


@lru_cache(maxsize=1024)
def _load_perfect_hash(address: str, build: str) -> tuple[PerfectHash, int]:
    """Load a partition's hash function and slot table offset. ``build`` prevents stale cache hits after a rebuild."""
    with open_file(address) as stream:
        return PerfectHash.read(stream), stream.tell()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07d}.bin"


def _key_hashes(digests: pa.Array) -> np.ndarray:
    return TextBatch.of(digests).data.view("<u8").reshape(-1, 2)


def _split_at_breaks(
    batch: pa.RecordBatch, breaks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch after each row where ``breaks`` is true."""
    for start, stop in pairwise([0, *np.flatnonzero(breaks) + 1, len(batch)]):
        yield batch.slice(start, stop - start)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back through the index, and return their offsets and checksums."""
    docs = DOCUMENTS.read(spark, data_dir)
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    store = TokenStore.write(
        docs, create_scratch_dir(spark, "token-store"), vocabulary, end_id=1
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
