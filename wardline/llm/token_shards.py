"""Storage of a corpus as a single stream of token ids in grammar-compressed shards.

Each task writes one file of concatenated shards. A shard contains whole documents and has its own
grammar, so any document can be decoded from a single range read. The shard layout is:

    "WRP1", the CRC-32 of the body (4 bytes), then packed arrays (see `grammar.write_packed`) of
    document ids, their null mask, document lengths, the number of terminals, the rules'
    left symbols, right symbols and expansion lengths, and the compressed sequence.

The manifest has one row per shard: `file`, `offset`, `n_bytes`, `n_docs`, `n_tokens`, `n_rules`,
`least_id`, `greatest_id`, and `start`, the total number of tokens in all preceding shards.
"""

import io
import zlib
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import document_key, get_shuffle_partitions, store
from wardline.llm.grammar import Grammar, read_packed, write_packed
from wardline.llm.library_encoder import library_encoder
from wardline.llm.pieces import ID_TYPE, read_tokenizer
from wardline.llm.shared_files import SharedFolder
from wardline.llm.tasks import map_batches, map_partitions, utf8_texts
from wardline.operators.skew import with_running_total

_MAGIC = b"WRP1"
_MANIFEST_INT_COLUMNS = (
    "part",
    "offset",
    "n_bytes",
    "n_docs",
    "n_tokens",
    "n_rules",
    "least_id",
    "greatest_id",
)

_Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class Shard:
    """Consecutive documents: their ids, token counts, and the grammar encoding their tokens."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    grammar: Grammar

    @classmethod
    def of(cls, documents: list[_Document]) -> Self:
        doc_ids, tokens = zip(*documents)
        lengths = np.array([len(ids) for ids in tokens])
        return cls(list(doc_ids), lengths, Grammar.of(np.concatenate(tokens)))

    def to_bytes(self) -> bytes:
        body = io.BytesIO()
        write_packed(body, np.array([doc_id or 0 for doc_id in self.doc_ids]))
        write_packed(body, np.array([doc_id is None for doc_id in self.doc_ids]))
        write_packed(body, self.lengths)
        self.grammar.write(body)
        return _build_checksum_header(body.getvalue()) + body.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        if content[:8] != _build_checksum_header(content[8:]):
            raise ValueError("not a token shard, or a damaged one")
        body = io.BytesIO(content[8:])
        doc_ids, is_null, lengths = (read_packed(body) for _ in range(3))
        return cls(
            np.ma.array(doc_ids, mask=is_null).tolist(), lengths, Grammar.read(body)
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize `docs`, append `end_id` to each document, and write the shards to a new directory.

    Documents are sorted by ascending `doc_id`, nulls last, with ties broken by text hash. Every row
    is written, including duplicates; a null or empty text is encoded as just `end_id`. Documents
    are never split across shards, so a shard can exceed `shard_tokens`. Other columns are ignored.
    Returns the manifest, which is empty for empty input.
    """
    target = SharedFolder.new(docs.sparkSession, folder)
    # The source partition id acts as a salt, so heavily duplicated rows can span range partitions.
    sorted_docs = (
        docs.select(
            document_key(), F.spark_partition_id().alias("origin"), "doc_id", "text"
        )
        .select("doc.*", "origin", "doc_id", "text")
        .repartitionByRange("id", "text_hash", "origin")
        .sortWithinPartitions("id", "text_hash")
    )
    shards = map_partitions(
        sorted_docs.select("doc_id", "text"),
        partial(
            _write_file, target, read_tokenizer(tokenizer_file), end_id, shard_tokens
        ),
        ", ".join(
            ["file string", *(f"{name} bigint" for name in _MANIFEST_INT_COLUMNS)]
        ),
    )
    totals = with_running_total(
        store(shards),
        "end",
        F.col("n_tokens"),
        keys=[],
        blocks=[F.col("part")],
        order=["offset"],
    )
    manifest = totals.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end", "part"
    )
    return target.write_manifest(manifest)


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers. If `doc_ids` is given,
    shards are pruned by their id range and only the requested documents are decompressed.
    """
    source = SharedFolder.at(spark, folder)
    shards = source.read_manifest(spark)
    if doc_ids is not None:
        doc_ids = frozenset(doc_ids)
        requested_ids = F.lit(sorted(doc_ids)).cast("array<bigint>")
        shards = shards.where(
            F.exists(
                requested_ids,
                lambda x: x.between(F.col("least_id"), F.col("greatest_id")),
            )
        )
    return map_batches(
        shards.repartition(get_shuffle_partitions(spark), "file", "offset"),
        partial(_read_shards, source, doc_ids),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _build_checksum_header(body: bytes) -> bytes:
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        ids, bounds = library_encoder(definition).encode(utf8_texts(batch["text"]))
        terminated_ids = np.insert(ids, bounds[1:], end_id)
        splits = (bounds + np.arange(len(bounds)))[1:-1]
        yield from zip(batch["doc_id"].to_pylist(), np.split(terminated_ids, splits))


def _group_into_shards(
    documents: Iterable[_Document], shard_tokens: int
) -> Iterator[Shard]:
    buffer, n_tokens = [], 0
    for document in documents:
        buffer.append(document)
        n_tokens += len(document[1])
        if n_tokens >= shard_tokens:
            yield Shard.of(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield Shard.of(buffer)


def _write_file(
    folder: SharedFolder,
    definition: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = _group_into_shards(
        _tokenize_batches(batches, definition, end_id), shard_tokens
    )
    first_shard = next(shards, None)
    if first_shard is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06d}.rp"
    offset = 0
    manifest_rows = []
    with folder.created(name) as stream:
        for shard in chain([first_shard], shards):
            content = shard.to_bytes()
            stream.write(content)
            non_null_ids = [
                doc_id for doc_id in shard.doc_ids if doc_id is not None
            ] or [None]
            sizes = (
                len(content),
                len(shard.doc_ids),
                shard.lengths.sum(),
                len(shard.grammar.left),
            )
            manifest_rows.append(
                (name, partition_id, offset, *sizes, non_null_ids[0], non_null_ids[-1])
            )
            offset += len(content)
    fields = pa.struct(
        {"file": pa.string()} | dict.fromkeys(_MANIFEST_INT_COLUMNS, pa.int64())
    )
    yield pa.RecordBatch.from_struct_array(pa.array(manifest_rows, fields))


def _read_shards(
    folder: SharedFolder, doc_ids: Collection[int] | None, listed: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for entry in listed.to_pylist():
        with folder.opened(entry["file"]) as file:
            shard = Shard.from_bytes(file.read_at(entry["n_bytes"], entry["offset"]))
        bounds = np.append(0, np.cumsum(shard.lengths))
        if doc_ids is None:
            doc_indices = list(range(len(shard.doc_ids)))
            tokens = np.split(shard.grammar.expand(), bounds[1:-1])
        else:
            doc_indices = [
                i for i, doc_id in enumerate(shard.doc_ids) if doc_id in doc_ids
            ]
            tokens = [
                shard.grammar.expand(bounds[i], bounds[i + 1]) for i in doc_indices
            ]
        yield pa.record_batch(
            {
                "doc_id": pa.array([shard.doc_ids[i] for i in doc_indices], pa.int64()),
                "start": entry["start"] + bounds[doc_indices],
                "n_tokens": shard.lengths[doc_indices],
                "ids": pa.array(
                    [np.asarray(ids, ID_TYPE).tobytes() for ids in tokens], "binary"
                ),
            }
        )
