"""Export a corpus as binary files of token ids, in which any token can be read without decoding its neighbours.

An export is a folder of shard files and a Parquet table, ``manifest``, that lists each shard with the corpus-wide
offset of its first token. A shard has the following layout, with all numbers little-endian::

    b"TOKDAC01", the document count and the distinct token id count (64 bits each)
    the document ids (signed, 64 bits), then each document's end offset (64 bits)
    the dictionary of distinct token ids, most frequent first (32 bits)
    each token's dictionary index, as directly addressable codes (see `addressable_codes`)

Each task attempt writes uniquely named files, and Spark commits the manifest. Orphaned files from a lost executor are
therefore never listed, and an export without a manifest is incomplete.
"""

from __future__ import annotations

import codecs
import json
import os
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

from channelbook.functions.columns import to_column
from channelbook.llm import ragged
from channelbook.llm.addressable_codes import CodedSequence, ReadAt, encode
from channelbook.llm.characters import class_table, pretokenize
from channelbook.session import create_local_df, materialize

# A chunk of documents: (document ids, token count per document, flattened token ids).
_EncodedChunk = tuple[np.ndarray, np.ndarray, np.ndarray]

_MAGIC = b"TOKDAC01"
_WRITE_RESULT_SCHEMA = "task int, file string, offset long, n_docs long, n_tokens long"
_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long"
_WORD_CACHE_SIZE = 500_000

# Byte-level vocabulary alphabet: visible bytes map to themselves, the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 22,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every text with a ``tokenizers`` file, append ``end_id``, and write the ids in document order.

    ``folder`` must be a new path or URI that both Spark and Arrow can open on every node.

    - Null or empty text is encoded as just ``end_id``. A document is never split across shards, regardless of length.
    - Rows with duplicate ids are all written, ordered by text.
    - Rows with a null id cannot be ordered and are dropped.
    - Other columns are ignored. Empty input produces an empty manifest.
    """
    spark, folder = docs.sparkSession, _absolute_path(folder)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    char_classes = (
        class_table(_match_tokenizers_class)
        if _uses_standard_pretokenizer(tokenizer_json)
        else None
    )
    broadcast_config = spark.sparkContext.broadcast((tokenizer_json, char_classes))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            _encode_batches(batches, _CachingEncoder(*broadcast_config.value), end_id),
            folder,
            shard_tokens,
        )

    valid_docs = docs.select(
        to_column(id_column).cast("long").alias("doc_id"),
        F.coalesce(to_column(text), F.lit("")).alias("text"),
    ).filter(F.col("doc_id").isNotNull())
    # The text prefix lets rows with the same id span partitions, without sampling full texts for the range bounds.
    sorted_docs = valid_docs.repartitionByRange(
        "doc_id", F.substring("text", 1, 32)
    ).sortWithinPartitions("doc_id", "text")
    shards = materialize(sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))

    task_totals = sorted(shards.groupBy("task").agg(F.sum("n_tokens")).collect())
    task_offsets = zip(
        (task for task, _ in task_totals),
        accumulate((n for _, n in task_totals), initial=0),
        strict=False,
    )
    joined = shards.join(
        F.broadcast(create_local_df(spark, task_offsets, "task int, before long")),
        "task",
    )
    manifest = joined.select(
        "file", (F.col("before") + F.col("offset")).alias("start"), "n_docs", "n_tokens"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read an export as one row per document: ``doc_id``, ``start`` (corpus-wide token offset) and ``ids``.

    ``ids`` includes the end id. It is an array or, if ``packed``, a binary value of little-endian 32-bit integers.
    """
    folder = _absolute_path(folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_shard_documents(
                    TokenShard(file.read_at), entry["start"], packed
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(max(1, manifest.count() // 2))
    return repartitioned.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


class TokenShard:
    """Random-access reader for one shard file, backed by an Arrow-style ``read_at(size, position)`` callable."""

    def __init__(self, read_at: ReadAt):
        header = read_at(24, 0)
        if header[:8] != _MAGIC:
            raise ValueError("not a token shard")
        n_docs, n_ids = np.frombuffer(header, "<i8", 2, 8).tolist()
        tables = read_at(16 * n_docs + 4 * n_ids, len(header))
        self.doc_ids = np.frombuffer(tables, "<i8", n_docs)
        self.offsets = np.append(0, np.frombuffer(tables, "<i8", n_docs, 8 * n_docs))
        self._ids = np.frombuffer(tables, "<i4", n_ids, 16 * n_docs)
        self._places = CodedSequence(read_at, len(header) + len(tables))

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, position: int) -> int:
        return int(self._ids[self._places[position]])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, relative to the start of this shard."""
        return self._ids.take(self._places.read(start, stop))


def _serialize_shard(
    doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    counts = np.bincount(ids)
    dictionary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_index = np.zeros(len(counts), np.uint32)
    id_to_index[dictionary] = np.arange(len(dictionary))
    tables = np.concatenate(
        [[len(doc_ids), len(dictionary)], doc_ids, np.cumsum(lengths)]
    ).astype("<i8")
    return b"".join(
        [
            _MAGIC,
            tables.tobytes(),
            dictionary.astype("<i4").tobytes(),
            encode(id_to_index.take(ids)),
        ]
    )


def _read_shard_documents(
    shard: TokenShard, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.slices_by_weight(
        np.diff(shard.offsets), ragged.CHUNK_BYTES // 4
    ):
        bounds = shard.offsets[chunk.start : chunk.stop + 1]
        flat = shard.read(int(bounds[0]), int(bounds[-1]))
        offsets = bounds - bounds[0]
        ids = (
            ragged.binary_array(flat.view(np.uint8), 4 * offsets)
            if packed
            else ragged.list_array(flat, offsets)
        )
        yield pa.record_batch(
            {"doc_id": shard.doc_ids[chunk], "start": start + bounds[:-1], "ids": ids}
        )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: _CachingEncoder, end_id: int
) -> Iterator[_EncodedChunk]:
    for batch in batches:
        for chunk in ragged.chunk_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][chunk])
            yield batch["doc_id"][chunk].to_numpy(), np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], end_id
            )


def _write_shards(
    chunks: Iterator[_EncodedChunk], folder: str, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for shard_index, (doc_ids, lengths, ids) in enumerate(
        _group_into_shards(chunks, shard_tokens)
    ):
        filename = (
            f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.dac"
        )
        with fs.open_output_stream(f"{root}/{filename}") as file:
            file.write(_serialize_shard(doc_ids, lengths, ids))
        stats = {"offset": [offset], "n_docs": [len(doc_ids)], "n_tokens": [len(ids)]}
        yield pa.record_batch(
            {"task": pa.array([partition_id], pa.int32()), "file": [filename], **stats}
        )
        offset += len(ids)


def _group_into_shards(
    chunks: Iterator[_EncodedChunk], shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Regroup chunks into shards of at most ``shard_tokens`` tokens, unless a single document exceeds that limit."""
    buffer, n_buffered = [], 0
    for doc_ids, lengths, ids in chunks:
        offsets = ragged.lengths_to_offsets(lengths)
        for doc_slice in ragged.slices_by_weight(lengths, shard_tokens):
            tokens = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            if buffer and n_buffered + len(tokens) > shard_tokens:
                yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
                buffer, n_buffered = [], 0
            buffer.append((doc_ids[doc_slice], lengths[doc_slice], tokens))
            n_buffered += len(tokens)
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _absolute_path(folder: str) -> str:
    return folder.rstrip("/") if ":/" in folder else os.path.abspath(folder)


def _match_tokenizers_class(character_class: str, text: str) -> str:
    return normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(text)


def _uses_standard_pretokenizer(tokenizer_json: str) -> bool:
    """Return whether the tokenizer encodes each match of the standard byte-level split pattern independently."""
    config = json.loads(tokenizer_json)
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        config["model"].get("dropout"),
    ]
    return (
        pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not any(unsupported)
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when ``char_classes`` is provided for pre-tokenization."""

    def __init__(self, tokenizer_json: str, char_classes: np.ndarray | None):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._classes = char_classes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._tokenize = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        # Added tokens are matched before pre-tokenization, so texts that contain one go through the full tokenizer.
        bypass_cache = np.full(len(texts), self._classes is None)
        for token in self._added:
            bypass_cache |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        encodings = self._tokenizer.encode_batch_fast(
            texts.filter(bypass_cache).to_pylist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        if not bypass_cache.all():
            ids = pa.concat_arrays(
                [self._encode_by_word(texts.filter(~bypass_cache)), ids]
            )
            ids = (
                ids.take(np.argsort(np.argsort(bypass_cache, kind="stable")))
                if bypass_cache.any()
                else ids
            )
        return ids.flatten().to_numpy(), ragged.lengths_to_offsets(
            ragged.list_lengths(ids)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = pretokenize(texts, self._classes)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        packed = pa.array(
            [self._known.get(word) or self._learn(word) for word in distinct_words],
            pa.large_binary(),
        )
        data, offsets = ragged.text_bytes(packed.take(dict_encoded.indices))
        return ragged.list_array(data.view(np.int32), offsets[word_offsets] // 4)

    def _learn(self, word: bytes) -> bytes:
        byte_level_word, _ = codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)
        ids = self._known[word] = array(
            "i", [token.id for token in self._tokenize(byte_level_word)]
        ).tobytes()
        return ids
