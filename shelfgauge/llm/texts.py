"""Utilities for applying vectorised functions to a text column and splitting texts into words.

Words are sliced from Arrow's UTF-8 buffer and dictionary-encoded. This avoids creating a Python
object for every occurrence, and per-word operations run once per distinct word in a batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgauge.llm.arrays import group_indices, slice_by_weight, concat_ranges

# Bytes of text a task processes at a time, regardless of Arrow's batch size. A single text that
# exceeds this limit is processed whole.
BATCH_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def select_texts(df: DataFrame, *extra_cols: Column, source: str = "text") -> DataFrame:
    """Select the sanitised text column and `extra_cols` for transfer to Python workers.

    Also lowers the session's Arrow batch size limit unless one is already set. Spark's default is
    sized for short rows, and both the JVM and Python buffer each batch several times.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2 * BATCH_BYTES)
    return df.select(sanitize_utf8(source), *extra_cols)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (batch, texts) pairs of about `BATCH_BYTES`, treating null texts as empty strings."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, BATCH_BYTES):
            chunk = batch[row_slice]
            yield chunk, chunk[column].fill_null("")


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    source: str = "text",
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Apply `func` to the text column and return the `keep` columns followed by its results.

    `func` returns one array per column in `result_ddl`. A result column replaces a `keep` column
    of the same name. The `beside` columns are passed to `func` as additional arguments.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    passthrough_names = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    aliases = [
        source if name == source else f"kept_{i}"
        for i, name in enumerate(passthrough_names)
    ]
    passthrough_cols = (
        col("`" + name.replace("`", "``") + "`").alias(alias)
        for name, alias in zip(passthrough_names, aliases)
        if name != source
    )
    arg_names = [f"beside_{i}" for i in range(len(beside))]
    arg_cols = (column.alias(name) for column, name in zip(beside, arg_names))
    input_df = select_texts(df, *passthrough_cols, *arg_cols, source=source)
    schema = StructType(
        [input_df.schema[name] for name in aliases] + result_schema.fields
    )

    def process_batches(batches):
        for batch, texts in iter_text_batches(batches, source):
            results = func(texts, *(batch[name] for name in arg_names))
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [batch[name] for name in aliases] + arrays, names=schema.names
            )

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_names, *result_schema.names
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_classes(*groups: bytes) -> bytes:
    """Build a lookup table mapping each byte to its group index, or `len(groups)` if ungrouped."""
    class_ids = {
        byte: class_id for class_id, group in enumerate(groups) for byte in group
    }
    return bytes(class_ids.get(byte, len(groups)) for byte in range(256))


def classify_bytes(data: np.ndarray, classes: bytes) -> np.ndarray:
    """Map each byte to its class using a lookup table from `byte_classes`."""
    return np.frombuffer(data.tobytes().translate(classes), np.uint8)


WHITESPACE_CLASSES = byte_classes(WHITESPACE)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: text i is `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, classes: bytes = WHITESPACE_CLASSES) -> "Words":
        """Split texts into runs of bytes of the same class, dropping delimiters (class 0)."""
        data, bounds = get_utf8_buffers(texts)
        class_ids = classify_bytes(data, classes)
        in_word = class_ids > 0
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = class_ids[1:] != class_ids[:-1]
        is_start[bounds] = True
        is_start = is_start[:-1] & in_word
        word_bounds = np.searchsorted(np.flatnonzero(is_start), bounds)
        return cls._encode(
            data[in_word], np.flatnonzero(is_start[in_word]), word_bounds
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray
    ) -> "Words":
        """Split `get_utf8_buffers` output after each byte set in `split_mask`, keeping all bytes."""
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = split_mask
        is_start[bounds] = True
        starts = np.flatnonzero(is_start[:-1])
        return cls._encode(data, starts, np.searchsorted(starts, bounds))

    @classmethod
    def _encode(
        cls, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray
    ) -> "Words":
        offsets = pa.py_buffer(np.append(starts, len(data)))
        words = pa.LargeStringArray.from_buffers(
            len(starts), offsets, pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return group_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[self.ids]

    def positions_in(self, value_set: pa.Array) -> np.ndarray:
        """Return the index of each word in `value_set`, or -1 if it is not found."""
        return (
            pc.index_in(self.vocabulary, value_set=value_set)
            .fill_null(-1)
            .to_numpy()[self.ids]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of `width` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
