"""Byte-level BPE that encodes each distinct word of a corpus only once.

A *word* is a pre-token: one match of `characters.SPLIT_PATTERN`. Encoding takes two shuffles.

1. Each task explodes its texts into words, one block of texts at a time. Each block is dictionary-encoded: its *layout*
   records which distinct word occurs at each position, and the distinct words are hash-partitioned into buckets.
2. The first shuffle co-locates each bucket's words from all blocks, and each distinct word is encoded. It also moves
   each layout to the partition where its block will be reassembled.
3. The second shuffle moves only ids. They are joined back to the layouts, and the texts are reassembled by position.

Words are deduplicated within each block, so frequent words cause no skew. The words that a block sends to a bucket are
serialized as one compressed payload (``parcel``), because a row per word would take more space than the corpus itself.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from channelbook.functions.columns import to_column
from channelbook.llm import ragged
from channelbook.llm.characters import class_table, pretokenize
from channelbook.llm.frames import ROW, pack_rows, unpack_rows
from channelbook.session import get_shuffle_partitions

Ranks = dict[bytes, int]

# The address is the shuffle key: the block id for a layout, or the bucket's bitwise complement (negative) for words.
_REQUEST_SCHEMA = pa.schema(
    [pa.field("address", pa.int64(), nullable=False), pa.field("parcel", pa.binary())]
)
_RESPONSE_SCHEMA = pa.schema([*_REQUEST_SCHEMA, pa.field("bucket", pa.int64())])
_BUCKETS_PER_PARTITION = 2
_TOKENS_AT_ONCE = 1 << 18
# A task clears its cache when it exceeds this many distinct words. Evicted words are re-encoded if they recur.
_WORD_CACHE_SIZE = 2_000_000


def read_ranks(path: str) -> Ranks:
    """Read a vocabulary file with a base64-encoded token and its rank on each line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first. Runs in O(n log n)."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    *,
    text: str = "text",
    block_bytes: int = 16 << 20,
    max_buckets: int = 2048,
) -> DataFrame:
    """Replace the text column with ``ids``, its token ids. There are no special tokens.

    A task holds one block of texts, or the distinct words of one shuffle partition, in memory. ``max_buckets`` keeps a
    block from being split into payloads so small that serialization overhead dominates.

    - A null or empty text gets no ids. Texts and words of any length are encoded without truncation.
    - Every row is returned, including duplicates, so no key is needed. Empty input produces empty output.
    - Other columns pass through, nulls included, unless they are named ``ids``.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    spark = docs.sparkSession
    n_buckets = min(_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), max_buckets)
    classes_bc, ranks_bc = map(
        spark.sparkContext.broadcast, (class_table(_match_tiktoken_class), ranks)
    )
    packed = pack_rows(docs, text=to_column(text)).withColumn(
        ROW, F.col(ROW).withField(f"`{text}`", F.lit(False))
    )
    output_schema = StructType(
        [packed.schema[ROW], StructField("ids", ArrayType(IntegerType()))]
    )
    requests = (
        # Sort the rows deterministically so that a retried task produces the same blocks.
        packed.sortWithinPartitions(F.xxhash64("text"), F.col(ROW).cast("string"))
        .mapInArrow(
            lambda batches: _explode_words(
                batches, classes_bc.value, n_buckets, block_bytes
            ),
            from_arrow_schema(_REQUEST_SCHEMA),
        )
        .repartition(get_shuffle_partitions(spark), "address")
    )
    responses = (
        requests.mapInArrow(
            lambda batches: _encode_words(batches, ranks_bc.value),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )
        .repartition(get_shuffle_partitions(spark), "address")
        .groupBy("address")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "parcel")))["parcel"].alias(
                "answers"
            )
        )
    )
    result = requests.join(responses.hint("merge"), "address").mapInArrow(
        _reassemble_batches, output_schema
    )
    return unpack_rows(result, {"ids": F.col("ids")}).drop(text)


def decode_ids(docs: DataFrame, ranks: Ranks, *, ids: str = "ids") -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column.

    Each id is looked up in a table of token bytes. That table is only as large as the vocabulary and its keys are
    dense, so every task gets it as an array, which avoids exploding and re-aggregating the ids.

    An empty list decodes to empty bytes. A null list, null id or unknown id yields null.
    """
    # Hex-encode the bytes so they can be concatenated as strings. Any non-hex character makes the result null.
    missing = "?"
    hex_by_rank = {rank: token.hex() for token, rank in ranks.items()}
    token_bytes = F.split(
        F.lit(
            " ".join(
                hex_by_rank.get(rank, missing) for rank in range(max(hex_by_rank) + 1)
            )
        ),
        " ",
    )
    tokens = F.transform(to_column(ids), lambda token_id: F.get(token_bytes, token_id))
    return docs.withColumn("decoded", F.unhex(F.array_join(tokens, "", missing)))


def _match_tiktoken_class(character_class: str, text: str) -> str:
    """Return the characters that tiktoken matches to the class, using it as a single-byte encoding's split pattern."""
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=character_class,
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    return bytes(encoding.encode_ordinary(text)).decode()


def _explode_words(
    batches: Iterable[pa.RecordBatch],
    classes: np.ndarray,
    n_buckets: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(_iter_blocks(batches, block_bytes)):
        pretokenized = [pretokenize(chunk["text"], classes) for chunk in block]
        n_words = np.concatenate([np.diff(offsets) for _, offsets in pretokenized])
        dict_encoded = pa.concat_arrays(
            [words for words, _ in pretokenized]
        ).dictionary_encode()
        del pretokenized
        words, word_indices = dict_encoded.dictionary, dict_encoded.indices.to_numpy()
        data, offsets = ragged.text_bytes(words)
        bucket_ids = (
            ragged.hash_byte_ranges(data, offsets[:-1], np.diff(offsets)) % n_buckets
        ).astype(np.int32)
        frequencies = np.bincount(word_indices, minlength=len(words))

        request_order = np.lexsort((-frequencies, bucket_ids))
        word_codes = np.empty(len(words), np.uint32)
        word_codes[request_order[_argsort_by_frequency(frequencies[request_order])]] = (
            np.arange(len(words))
        )
        layout = _serialize_arrays(
            rows=pa.concat_arrays([chunk[ROW] for chunk in block]),
            n_words=_to_byte_planes(n_words),
            uses=_to_byte_planes(frequencies[request_order]),
            codes=_to_byte_planes(word_codes[word_indices]),
        )
        block_id = partition_id << 32 | block_index
        payloads = {block_id: layout}
        # A block without words still sends one request, so that the inner join has a matching response.
        for bucket_words in np.split(
            request_order, np.flatnonzero(np.diff(bucket_ids[request_order])) + 1
        ):
            data, offsets = ragged.text_bytes(words.take(bucket_words))
            request = _serialize_arrays(
                sender=np.array([block_id]),
                data=data,
                lengths=_to_byte_planes(np.diff(offsets)),
            )
            payloads[~int(bucket_ids[bucket_words].max(initial=0))] = request
        yield pa.record_batch(
            [list(payloads), list(payloads.values())], schema=_REQUEST_SCHEMA
        )


def _encode_words(
    batches: Iterable[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    word_cache: dict[bytes, tuple[int, ...]] = {}

    def build_response(bucket: int, request: dict[str, pa.Array]) -> pa.RecordBatch:
        words = ragged.binary_array(
            request["data"].to_numpy(),
            ragged.lengths_to_offsets(_from_byte_planes(request["lengths"])),
        ).to_pylist()
        if len(word_cache) > _WORD_CACHE_SIZE:
            word_cache.clear()
        ids = [
            word_cache.get(word)
            or word_cache.setdefault(word, tuple(encode_word(word, ranks)))
            for word in words
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        downcast_ids = flat_ids.astype(np.min_scalar_type(flat_ids.max(initial=0)))
        payload = _serialize_arrays(
            ids=downcast_ids,
            lengths=_to_byte_planes(np.fromiter(map(len, ids), np.uint32)),
        )
        return pa.record_batch(
            [request["sender"], [payload], [bucket]], schema=_RESPONSE_SCHEMA
        )

    for batch in batches:
        for address, payload in zip(
            batch["address"].to_pylist(), batch["parcel"], strict=True
        ):
            if address < 0:
                yield build_response(~address, _deserialize_arrays(payload))


def _reassemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for layout, responses in zip(batch["parcel"], batch["answers"], strict=True):
            yield from _reassemble_block(
                _deserialize_arrays(layout),
                list(map(_deserialize_arrays, responses.values)),
            )


def _reassemble_block(
    layout: dict[str, pa.Array], responses: list[dict[str, pa.Array]]
) -> Iterator[pa.RecordBatch]:
    ids = np.concatenate(
        [response["ids"].to_numpy().astype(np.int32) for response in responses]
    )
    lengths = np.concatenate(
        [_from_byte_planes(response["lengths"]) for response in responses]
    )
    frequency_order = _argsort_by_frequency(_from_byte_planes(layout["uses"]))
    starts = ragged.lengths_to_offsets(lengths)[frequency_order]
    lengths = lengths[frequency_order]

    codes = _from_byte_planes(layout["codes"])
    n_words = _from_byte_planes(layout["n_words"])
    word_offsets = ragged.lengths_to_offsets(n_words)
    for chunk in ragged.slices_by_weight(n_words, _TOKENS_AT_ONCE):
        chunk_offsets = word_offsets[chunk.start : chunk.stop + 1]
        chunk_codes = codes[chunk_offsets[0] : chunk_offsets[-1]]
        flat_ids = ids[ragged.concat_ranges(starts[chunk_codes], lengths[chunk_codes])]
        id_lists = ragged.list_array(
            flat_ids,
            ragged.lengths_to_offsets(lengths[chunk_codes])[
                chunk_offsets - chunk_offsets[0]
            ],
        )
        yield pa.record_batch({ROW: layout["rows"][chunk], "ids": id_lists})


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in batches:
        for chunk in ragged.chunk_slices(
            batch["text"], min(block_bytes, ragged.CHUNK_BYTES)
        ):
            block.append(batch[chunk])
            size += block[-1].nbytes
            if size >= block_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


def _argsort_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    """Return word indices by descending frequency. Layouts assign codes in this order, as small codes compress well."""
    return np.argsort(-frequencies, kind="stable")


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split 32-bit integers into byte planes, least significant first, to improve compression."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel()


def _from_byte_planes(planes: pa.Array) -> np.ndarray:
    return planes.to_numpy().reshape(4, -1).T.ravel().view("<i4")


def _serialize_arrays(**columns: np.ndarray | pa.Array) -> bytes:
    """Serialize arrays, which may differ in length, as one compressed Arrow IPC stream."""
    lists = {
        name: ragged.list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    batch = pa.record_batch(lists)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(parcel: pa.Scalar) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(
        parcel.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].flatten() for name in batch.schema.names}
