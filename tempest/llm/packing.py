"""Texts compressed one by one: smaller on their way than Spark's own compression makes them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        texts = [(text.as_buffer() if text.is_valid else None) or pa.py_buffer(b"") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([t.size for t in texts], pa.int64()),
             pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())], ["doc_id", "n_bytes", "packed"])


def pack_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, packed) of documents with a long doc_id and a text; null becomes empty."""
    return documents.select("doc_id", "text").mapInArrow(_pack, "doc_id long, n_bytes long, packed binary")


def unpack_texts(rows: pa.RecordBatch | pa.Table) -> Iterator[bytes]:
    """The UTF-8 bytes of each packed text."""
    codec = pa.Codec("zstd")
    for packed, size in zip(rows.column("packed"), rows.column("n_bytes")):
        yield codec.decompress(packed.as_buffer(), size.as_py(), asbytes=True)
