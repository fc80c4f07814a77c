"""Writes a corpus as compressed token id files and reads back all or selected documents.

The output folder contains files in the :mod:`mapweave.llm.frames` format and a Parquet ``manifest`` with one row
per file. Each task attempt writes unique file names, and Spark commits the manifest rows of only one attempt, so
orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from mapweave.functions.batch import WorkerResource
from mapweave.llm.batches import rows_to_batches, iter_chunks, iter_rows
from mapweave.llm.columns import sanitize_text
from mapweave.llm.frames import FrameReader, FrameWriter
from mapweave.llm.text_encoders import TextEncoder, CachedWordEncoder
from mapweave.llm.vocabularies import TOKEN_ID, read_vocabulary
from mapweave.storage import qualify_path

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)

# Cap the number of documents per file because each file's seek table is held in memory.
_DOCUMENTS_PER_FILE = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    wordwise: bool = False,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Encode each ``text``, append ``end_id``, and write the token ids in ascending order of the integer ``doc_id``.

    ``tokenizer`` is the path to a ``tokenizers`` file, applied without special tokens, padding or truncation.
    ``wordwise`` produces the same ids much faster if the tokenizer is compatible with :class:`CachedWordEncoder`.
    ``folder`` must be accessible to both Spark and PyArrow from every executor, and must not already contain a
    manifest.

    Null or empty texts are encoded as just ``end_id``, and each text is one frame regardless of length. Null ids
    sort last, ties are broken by text hash, and duplicate rows are all written. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    encoder = WorkerResource(
        spark,
        read_vocabulary(tokenizer),
        CachedWordEncoder if wordwise else TextEncoder,
    )
    rows = docs.select(
        sanitize_text().alias("text"), col("doc_id").cast("long").alias("doc_id")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    write = partial(_write_files, folder, encoder, end_id, tokens_per_file)
    manifest = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's global token offset. Files are pruned by id range, and only the requested frames
    are fetched, decompressed and verified. Unknown ids are ignored; corrupt data fails the job.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    # The unpartitioned window processes only one row per file, not one per document.
    files = manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )
    requested_ids = (
        None
        if doc_ids is None
        else WorkerResource(spark, np.unique(np.fromiter(doc_ids, np.int64)))
    )
    repartitioned = files.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        partial(_read_files, folder, requested_ids), from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _encode_documents(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    end_bytes = np.array([end_id], TOKEN_ID).tobytes()
    for batch in batches:
        for texts, doc_ids in iter_chunks(batch.columns):
            for doc_id, packed in zip(
                doc_ids.to_pylist(), encoder.encode_all(texts.to_pylist())
            ):
                yield doc_id, np.frombuffer(packed + end_bytes, TOKEN_ID)


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path for PyArrow. Hadoop paths are not percent-encoded and use different S3 schemes."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _write_files(
    folder: str,
    shared: WorkerResource,
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (fs, root), rows = _file_system(folder), _encode_documents(
        shared.get(), end_id, batches
    )
    id_bytes = 2 if max(end_id, shared.get().highest_id) < 1 << 16 else 4
    for file_index, first_row in enumerate(rows):
        name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:06d}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream, id_bytes)
            for doc_id, token_ids in chain([first_row], rows):
                writer.add(doc_id, token_ids)
                if (
                    writer.n_tokens >= tokens_per_file
                    or len(writer.doc_ids) >= _DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [
            None
        ]
        yield from rows_to_batches(
            [
                (
                    name,
                    non_null_ids[0],
                    non_null_ids[-1],
                    len(writer.doc_ids),
                    writer.n_tokens,
                )
            ],
            _MANIFEST_SCHEMA,
        )


def _read_files(
    folder: str, wanted: WorkerResource | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _file_system(folder)
    for name, first_id, last_id, _, _, start in iter_rows(batches):
        ids_in_range = (
            None
            if wanted is None
            else _select_ids_in_range(wanted.get(), first_id, last_id)
        )
        if ids_in_range is None or ids_in_range:
            with fs.open_input_file(f"{root}/{name}") as file:
                # A full read fetches the file in one request instead of one per frame.
                reader = FrameReader(
                    pa.BufferReader(file.read_buffer())
                    if ids_in_range is None
                    else file
                )
                yield from rows_to_batches(
                    _iter_documents(reader, start, ids_in_range), _DOCUMENT_SCHEMA
                )


def _select_ids_in_range(
    ids: np.ndarray, first: int | None, last: int | None
) -> set[int]:
    return (
        set()
        if first is None
        else set(
            ids[ids.searchsorted(first) : ids.searchsorted(last, "right")].tolist()
        )
    )


def _iter_documents(
    reader: FrameReader, start: int, wanted: set[int] | None
) -> Iterator[tuple]:
    for frame_index, doc_id in enumerate(reader.doc_ids):
        if wanted is None or doc_id in wanted:
            token_ids = reader.read(frame_index)
            yield doc_id, start + int(reader.starts[frame_index]), len(
                token_ids
            ), token_ids.tobytes()
