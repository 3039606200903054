"""Tokenized documents in raw binary shards, with constant-time lookup by doc_id.

    tokens/NNNNNN.bin   raw little-endian token ids; documents are sorted by doc_id within and across shards
    index/NNNNNN.mph    a length-prefixed minimal perfect hash function, followed by one entry per slot
    contents/           Parquet: the doc_id, shard, offset and n_tokens of every document
    manifest.json       the token id dtype and the size of each shard; written last as the commit marker

A key's fingerprint selects its index partition, the partition's hash function gives the slot, and the slot's entry
gives the shard and offset. The entry also stores the fingerprint, so missing keys never produce false positives.

Tasks write to temporary files and then rename them. The output is deterministic, so tasks are safe to retry.
File I/O uses PyArrow's file systems: local or mounted folders, HDFS, S3 and GCS.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from blocktime.errors import MissingSourceError, UsageError, VerificationError
from blocktime.llm.arrays import binary_array, bounded_slices, run_starts, start_offsets
from blocktime.llm.id_ranges import BYTES_PER_RANGE, IdRanges
from blocktime.llm.perfect_hash import PerfectHash
from blocktime.llm.tasks import (
    Batches,
    map_batches,
    partition_count,
    text_slices,
    to_utf8,
)
from blocktime.llm.tokenizing import TOKEN_ID, TOKENIZER_SLICE_BYTES, Vocabulary
from blocktime.sources.files import Location

KEYS_PER_INDEX_PART = 1 << 17

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<i4"), ("shard", "<i4")]
)
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens int"
_HEADER_BYTES = 8
_READ_BYTES = 1 << 22
# Matches the seed of Spark's xxhash64, which is collision-free for a single 64-bit integer.
_FINGERPRINT_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. Use `write` or `open` to get an instance."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    index_parts: int

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        *,
        text_bytes_per_shard: int = BYTES_PER_RANGE,
        keys_per_index_part: int = KEYS_PER_INDEX_PART,
    ) -> "TokenStore":
        """Tokenize full documents into `folder`, which must be accessible to all executors and not exist yet.

        Null or empty text is stored as just the end-of-document token. Rows with a null doc_id are dropped, and
        the rest are deduplicated by doc_id, keeping the text that sorts first. Other columns are ignored. Empty
        input produces an empty store.
        """
        spark = documents.sparkSession
        root = Location(spark, folder).qualified()
        if root.exists():
            raise UsageError(
                f"{root.uri} exists already; a token store needs a new folder"
            )
        texts = documents.select(col("doc_id").cast("bigint"), "text").dropna(
            subset="doc_id"
        )
        ranges = IdRanges.of(texts, text_bytes_per_shard)
        sharded_df = ranges.numbered(texts.withColumn("text", to_utf8("text")), "shard")
        sorted_df = sharded_df.repartitionById(
            len(ranges), "shard"
        ).sortWithinPartitions("doc_id", "text")
        write_shards = partial(_write_shards, folder=root.uri, vocabulary=vocabulary)
        map_batches(sorted_df, write_shards, _LOCATION_SCHEMA).write.parquet(
            (root / "contents").uri
        )

        contents = spark.read.schema(_LOCATION_SCHEMA).parquet((root / "contents").uri)
        num_parts = partition_count(contents.count(), keys_per_index_part)
        map_batches(
            _repartition_by_index_part(contents, num_parts),
            partial(_write_index, folder=root.uri),
            "part int",
        ).collect()
        token_counts = dict(contents.groupBy("shard").agg(F.sum("n_tokens")).collect())
        store = cls(
            root.uri,
            vocabulary.id_type,
            [token_counts.get(shard, 0) for shard in range(len(ranges))],
            num_parts,
        )
        manifest = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        (root / "manifest.json").create_text(json.dumps(manifest))
        return store

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at an absolute path or URI. Data loaders can call this and `get` without Spark."""
        try:
            with _open(f"{folder}/manifest.json") as file:
                return cls(folder, **json.loads(file.read()))
        except FileNotFoundError as error:
            raise MissingSourceError(f"No finished token store in {folder}") from error

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes two small reads once the partition's hash is cached."""
        key = int(doc_id).to_bytes(8, "little", signed=True)
        fingerprint = np.array([xxh64_intdigest(key, _FINGERPRINT_SEED)], np.uint64)
        _, entries = self._look_up(
            int(fingerprint.view(np.int64)[0]) % self.index_parts, fingerprint
        )
        return (
            self._payload(
                int(entries["shard"][0]), entries["offset"], entries["n_tokens"]
            )
            if len(entries)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the doc_id of every stored document."""
        return spark.read.schema("doc_id bigint").parquet(f"{self.folder}/contents")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct doc_id of `keys` in the index and read its document. Missing keys are skipped.

        Returns doc_id, start (the document's global token offset), n_tokens, and ids as a `TOKEN_ID` binary.
        """
        distinct_keys = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
        locations = map_batches(
            _repartition_by_index_part(distinct_keys, self.index_parts),
            self._locate,
            _LOCATION_SCHEMA,
        )
        by_shard = locations.repartitionById(
            len(self.shard_tokens), "shard"
        ).sortWithinPartitions("shard", "offset")
        return map_batches(
            by_shard,
            self._read,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    @cached_property
    def _functions(self) -> dict[int, tuple[PerfectHash, int]]:
        """Lazily populated cache of each index partition's hash function and the byte offset of its entries."""
        return {}

    def _look_up(
        self, part: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `fingerprints` that match a stored key, and their index entries."""
        with _open(_index_file(self.folder, part)) as file:
            if part not in self._functions:
                hash_size = int.from_bytes(file.read(_HEADER_BYTES), "little")
                self._functions[part] = (
                    PerfectHash.from_bytes(file.read(hash_size)),
                    _HEADER_BYTES + hash_size,
                )
            perfect_hash, entries_offset = self._functions[part]
            slots = perfect_hash.slots(fingerprints)
            candidates = np.argsort(slots)[np.count_nonzero(slots < 0) :]
            sizes = np.full(len(candidates), _INDEX_ENTRY_DTYPE.itemsize)
            entries = np.frombuffer(
                _read_ranges(file, entries_offset + slots[candidates] * sizes, sizes),
                _INDEX_ENTRY_DTYPE,
            )
        is_stored = entries["fingerprint"] == fingerprints[candidates]
        return candidates[is_stored], entries[is_stored]

    def _payload(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        itemsize = np.int64(np.dtype(self.id_type).itemsize)
        with _open(_shard_file(self.folder, shard)) as file:
            return np.frombuffer(
                _read_ranges(file, offsets * itemsize, lengths * itemsize), self.id_type
            ).astype(TOKEN_ID)

    def _locate(self, batches: Batches) -> Batches:
        for part, batch in _split_on_key_change(batches, "part"):
            matched_rows, entries = self._look_up(
                part, batch["fingerprint"].to_numpy().view(np.uint64)
            )
            locations = {
                name: entries[name] for name in ("shard", "offset", "n_tokens")
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(matched_rows), **locations}
            )

    def _read(self, batches: Batches) -> Batches:
        shard_starts = start_offsets(np.array(self.shard_tokens))
        for shard, batch in _split_on_key_change(batches, "shard"):
            offsets = batch["offset"].to_numpy()
            lengths = batch["n_tokens"].to_numpy().astype(np.int64)
            for rows in bounded_slices(lengths * TOKEN_ID.itemsize, _READ_BYTES):
                ids = binary_array(
                    self._payload(shard, offsets[rows], lengths[rows]), lengths[rows]
                )
                columns = [
                    batch["doc_id"][rows],
                    shard_starts[shard] + offsets[rows],
                    lengths[rows],
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )


def _repartition_by_index_part(df: DataFrame, num_parts: int) -> DataFrame:
    fingerprint = xxhash64("doc_id")
    keyed_df = df.withColumns(
        {
            "fingerprint": fingerprint,
            "part": pmod(fingerprint, lit(num_parts)).cast("int"),
        }
    )
    return keyed_df.repartitionById(num_parts, "part")


def _write_shards(batches: Batches, folder: str, vocabulary: Vocabulary) -> Batches:
    for shard, shard_batches in groupby(
        _split_on_key_change(_deduplicate_by_id(batches), "shard"), itemgetter(0)
    ):
        tokens_written = 0
        with _atomic_write(_shard_file(folder, shard)) as file:
            for _, batch in shard_batches:
                for rows in text_slices(batch["text"], TOKENIZER_SLICE_BYTES):
                    ids, lengths = vocabulary.encode(batch["text"][rows].to_pylist())
                    file.write(ids.tobytes())
                    locations = {
                        "offset": tokens_written + start_offsets(lengths),
                        "n_tokens": pa.array(lengths, pa.int32()),
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "shard": batch["shard"][rows],
                            **locations,
                        }
                    )
                    tokens_written += len(ids)


def _write_index(batches: Batches, folder: str) -> Batches:
    """Write the index file for this task's partition, even if the partition is empty."""
    part = TaskContext.get().partitionId()
    chunks = [np.empty(0, _INDEX_ENTRY_DTYPE)]
    for batch in batches:
        chunks.append(
            np.rec.fromarrays(
                [batch[name].to_numpy() for name in _INDEX_ENTRY_DTYPE.names],
                dtype=_INDEX_ENTRY_DTYPE,
            )
        )
    entries = np.concatenate(chunks)
    perfect_hash = PerfectHash.of(entries["fingerprint"])
    serialized_hash = perfect_hash.to_bytes()
    with _atomic_write(_index_file(folder, part)) as file:
        file.write(
            len(serialized_hash).to_bytes(_HEADER_BYTES, "little") + serialized_hash
        )
        file.write(
            entries[np.argsort(perfect_hash.slots(entries["fingerprint"]))].tobytes()
        )
    yield pa.record_batch({"part": pa.array([part], pa.int32())})


def _deduplicate_by_id(batches: Batches) -> Batches:
    previous_id = None
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        unique_indices = run_starts(doc_ids)[int(doc_ids[0] == previous_id) :]
        yield batch if len(unique_indices) == len(batch) else batch.take(unique_indices)
        previous_id = doc_ids[-1]


def _split_on_key_change(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch wherever `key_column` changes and yield (key, slice) pairs."""
    for batch in batches:
        keys = batch[key_column].to_numpy()
        starts = run_starts(keys).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield int(keys[start]), batch[start:stop]


def _read_ranges(file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Read and concatenate byte ranges sorted by offset, coalescing nearby ranges into a single read."""
    group_starts = run_starts(starts // _READ_BYTES)
    ends = starts + sizes
    chunks = []
    for first, stop in zip(group_starts, [*group_starts[1:], len(starts)]):
        base = int(starts[first])
        block = file.read_at(int(ends[stop - 1]) - base, base)
        if len(block) < ends[stop - 1] - base:
            raise VerificationError(
                "A file of the token store is shorter than its index says"
            )
        chunks += [
            block[start - base : end - base]
            for start, end in zip(starts[first:stop], ends[first:stop])
        ]
    return b"".join(chunks)


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/tokens/{shard:06d}.bin"


def _index_file(folder: str, part: int) -> str:
    return f"{folder}/index/{part:06d}.mph"


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve(uri)
    parent = path.rpartition("/")[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)
