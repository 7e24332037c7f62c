"""Pack token ids into Arrow IPC stream files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ascending id order and can span sequence boundaries. Each row has

- ``input_ids``: a fixed-size list of uint16 token ids, or uint32 for a large vocabulary,
- ``attention_mask``: false for padding, which only occurs in the last sequence of a file,
- ``document_end``: true at the last token of each document,
- ``doc_ids``: the documents that end in the sequence.

The ``index`` table alongside the files lists each file with its global token offset. It is written last,
so a directory without it is incomplete.
"""

import hashlib
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from ticketloom.llm.arrays import to_list_array, lengths_to_offsets, from_list_array
from ticketloom.llm.rows import freeing_shuffles
from ticketloom.llm.words import WordCache, split_words
from ticketloom.llm.workers import (
    get_or_create_cached,
    map_batches,
    new_file,
    open_file,
    iter_text_slices,
)
from ticketloom.scratch import create_literal_table
from ticketloom.session import get_shuffle_partitions
from ticketloom.sources import files

_INDEX_SCHEMA = "file string, documents long, sequences long, tokens long, start long"
_WORDS_PER_CALL = 256
_NON_LATIN_1 = re.compile(r"[^\x00-\xff]")
_PADDING_ID = 0


class _Encoder:
    """Per-worker tokenizer wrapper."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cached = WordCache(self._encode_words) if by_word else None

    def _encode_together(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode words in one tokenizer call, returning the token ids and each token's word index."""
        joined = " ".join(words)
        # A single string encodes faster than a word list, but only trust its offsets when no characters can combine.
        if _NON_LATIN_1.search(joined):
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            return encoded.ids, np.array(encoded.word_ids, int)
        encoded = self._tokenizer.encode(joined, add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        return encoded.ids, np.searchsorted(
            word_ends, [start for start, _ in encoded.offsets], "right"
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            chunk_ids, word_indices = self._encode_together(chunk)
            ids += chunk_ids
            lengths += np.bincount(word_indices, minlength=len(chunk)).tolist()
        return to_list_array(
            np.array(ids, np.min_scalar_type(self.largest_id)),
            lengths_to_offsets(lengths),
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._cached:
            words, text_offsets = split_words(texts)
            ids, word_offsets = from_list_array(self._cached(words))
            return ids, word_offsets[text_offsets]
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


@dataclass(frozen=True)
class _TokenFileWriter:
    folder: str
    definition: str
    by_word: bool
    end_id: int
    sequence_length: int
    batch_sequences: int

    def _encoded(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield the token ids (including ``end_id``), end-of-document mask and ``doc_id`` values for each chunk."""
        cache_key = hashlib.sha256(self.definition.encode()).digest(), self.by_word
        encoder = get_or_create_cached(
            cache_key, lambda: _Encoder(self.definition, self.by_word)
        )
        id_dtype = (
            np.uint16 if max(encoder.largest_id, self.end_id) < 1 << 16 else np.uint32
        )
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                ids, offsets = encoder(texts)
                is_end = np.insert(np.zeros(len(ids), bool), offsets[1:], True)
                yield np.insert(
                    ids.astype(id_dtype), offsets[1:], self.end_id
                ), is_end, batch["doc_id"][row_slice]

    def _sequences(
        self, ids: np.ndarray, is_end: np.ndarray, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        padding = (0, -len(ids) % self.sequence_length)
        flat_cols = {
            "input_ids": np.pad(ids, padding, constant_values=_PADDING_ID),
            "attention_mask": np.pad(np.ones(len(ids), bool), padding),
            "document_end": np.pad(is_end, padding),
        }
        ends_per_sequence = (
            flat_cols["document_end"].reshape(-1, self.sequence_length).sum(1)
        )
        list_cols = {
            name: pa.FixedSizeListArray.from_arrays(
                flat_cols[name], self.sequence_length
            )
            for name in flat_cols
        }
        return pa.record_batch(
            {
                **list_cols,
                "doc_ids": to_list_array(
                    doc_ids, lengths_to_offsets(ends_per_sequence)
                ),
            }
        )

    def _packed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of exactly ``batch_sequences`` sequences, then a final batch with any remainder."""
        tokens_per_batch = self.sequence_length * self.batch_sequences
        remainder = None
        for ids, is_end, doc_ids in self._encoded(batches):
            if remainder:
                ids = np.concatenate([remainder[0], ids])
                is_end = np.concatenate([remainder[1], is_end])
                doc_ids = pa.concat_arrays([remainder[2], doc_ids])
            while len(ids) >= tokens_per_batch:
                num_completed = np.count_nonzero(is_end[:tokens_per_batch])
                yield self._sequences(
                    ids[:tokens_per_batch],
                    is_end[:tokens_per_batch],
                    doc_ids[:num_completed],
                )
                ids = ids[tokens_per_batch:]
                is_end = is_end[tokens_per_batch:]
                doc_ids = doc_ids[num_completed:]
            remainder = (ids, is_end, doc_ids) if len(ids) else None
        if remainder:
            yield self._sequences(*remainder)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = self._packed(batches)
        if (first_batch := next(packed, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08}.arrows"
        num_docs = 0
        num_sequences = 0
        num_tokens = 0
        with new_file(f"{self.folder}/{file_name}") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as stream:
            for batch in chain([first_batch], packed):
                stream.write_batch(batch)
                num_docs += len(batch["doc_ids"].flatten())
                num_sequences += len(batch)
                num_tokens += batch["attention_mask"].flatten().true_count
        yield pa.record_batch(
            {
                "file": [file_name],
                "documents": [num_docs],
                "sequences": [num_sequences],
                "tokens": [num_tokens],
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    by_word: bool = False,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows are not deduplicated. Rows with the same ``doc_id``
    are ordered by a hash of their text, and null ids sort last. Other columns are ignored, and empty
    input produces an empty index. One row per file is collected to the driver.

    ``by_word`` encodes each distinct word only once, which is several times faster. It produces the same ids if
    the tokenizer splits on whitespace and discards it, and must be disabled for any other tokenizer.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    writer = _TokenFileWriter(
        files.qualify_path(spark, folder),
        tokenizer_json,
        by_word,
        end_id,
        sequence_length,
        batch_sequences,
    )
    # The input partition id only breaks ties between identical rows, so heavily duplicated rows can span files.
    keyed = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_docs = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    with freeing_shuffles(spark):
        file_stats = sorted(
            map_batches(
                sorted_docs, writer, _INDEX_SCHEMA.removesuffix(", start long")
            ).collect()
        )
    starts = accumulate((stats.tokens for stats in file_stats), initial=0)
    index = create_literal_table(
        spark,
        [(*stats, start) for stats, start in zip(file_stats, starts)],
        _INDEX_SCHEMA,
    )
    index.coalesce(1).write.parquet(f"{folder}/index")


class TokenFile:
    """Random-access reader for the sequences in one file. Reads are zero-copy on a mounted file system."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(open_file(path)))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return a sequence's token ids, both masks and the documents that end in it, as views into the file."""
        batch_index, row_index = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return {name: batch[name][row_index].values for name in batch.schema.names}


def _read_file_spans(path: str, start: int) -> Iterator[pa.RecordBatch]:
    length = checksum = 0
    with open_file(path) as source:
        for batch in pa.ipc.open_stream(source):
            ids = (
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
            )
            *completed, remainder = np.split(
                ids.astype("<u4"), np.flatnonzero(batch["document_end"].flatten()) + 1
            )
            spans = np.zeros((3, len(completed)), np.int64)
            for i, segment in enumerate(completed):
                spans[:, i] = (
                    start,
                    length + len(segment),
                    zlib.crc32(segment, checksum),
                )
                start, length, checksum = start + length + len(segment), 0, 0
            length, checksum = length + len(remainder), zlib.crc32(remainder, checksum)
            yield pa.record_batch(
                [batch["doc_ids"].flatten(), *spans],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``documents``, ``sequences`` and ``tokens`` counts and global token offset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the token files for each ``doc_id``, its global offset ``start``, ``n_tokens`` and ``ids_crc32``.

    Padding is excluded. The checksum is computed over the token ids as little-endian 32-bit integers.
    """
    root = files.qualify_path(spark, folder)

    def read_spans(index_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in index_batches:
            for entry in batch.to_pylist():
                yield from _read_file_spans(f"{root}/{entry['file']}", entry["start"])

    index = read_token_index(spark, folder).repartition(get_shuffle_partitions(spark))
    return map_batches(
        index, read_spans, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
