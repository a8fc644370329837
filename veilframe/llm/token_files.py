"""Binary files of token ids whose document boundaries are Elias-Fano lists.

A file holds, in this order: the ids of its documents in a row (16 bits each if all fit,
else 32), the document ends as an Elias-Fano list, the document keys (ascending, less the
smallest) as another, and a footer of twelve little-endian 64-bit integers: bytes of an
id, documents, documents without a key, ids, smallest key, and for both lists the number
of low bits and the bytes of both parts; the last integer marks the format.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.elias_fano import EliasFano
from veilframe.llm.storage import stored
from veilframe.llm.tokens import encoder, id_checksums, with_end_id

_FOOTER, _FOOTER_BYTES = "<12q", 96
_FORMAT = 0x31464554
#: Ids read from a file at once, unless a single document has more.
READ_IDS = 1_000_000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them in ascending ``key`` order; returns one row per file.

    Columns: ``file`` (number, in key order), ``path``, ``n_docs``, ``n_ids``.  ``end_id``
    follows each document, so a null or empty text is one id long.  Null keys come first;
    rows with equal keys are all kept.  An empty table gives no rows.  Only ``key`` (an
    integer) and ``text`` are read.  A repeated task writes a new file, and only the files
    in the result count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        number = TaskContext.get().partitionId()
        name = f"ids-{number:06d}-{uuid.uuid4().hex[:8]}.bin"
        ends, keys, nulls, total = [], [], 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                tokens = with_end_id(encode.encode(batch.column(1)), end_id)
                out.write(tokens.ids.astype(f"<u{width}").tobytes())
                ends.append(tokens.bounds[1:] + total)
                total += len(tokens.ids)
                nulls += batch.column(0).null_count
                keys.append(batch.column(0).drop_null().to_numpy())
            ends, keys = np.concatenate([np.empty(0, np.int64), *ends]), np.concatenate([np.empty(0, np.int64), *keys])
            least = int(keys[0]) if len(keys) else 0
            footer = [width, len(ends), nulls, total, least]
            for values in (ends, keys - least):
                packed = EliasFano.of(values)
                parts = packed.parts()
                footer += [packed.low_bits, *map(len, parts)]
                for part in parts:
                    out.write(part)
            out.write(struct.pack(_FOOTER, *footer, _FORMAT))
        if len(ends):
            yield pa.record_batch([[number], [f"{folder}/{name}"], [len(ends)], [total]], ["file", "path", "n_docs", "n_ids"])

    first = F.col(key).asc_nulls_first()
    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(first).sortWithinPartitions(first)
    return stored(ordered.mapInArrow(write, "file long, path string, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens``, ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from read_token_file(path, before)

    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"), "file")
    return placed.repartition(F.col("file")).select("path", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_token_file(path: str, before: int = 0) -> Iterator[pa.RecordBatch]:
    """Documents of one file, in runs of about READ_IDS ids."""
    store, name = fs.FileSystem.from_uri(path)
    size = store.get_file_info(name).size
    with store.open_input_file(name) as file:
        width, n, nulls, total, least, *lists, mark = struct.unpack(_FOOTER, file.read_at(_FOOTER_BYTES, size - _FOOTER_BYTES))
        if mark != _FORMAT:
            raise ValueError(f"{path} is not a token file")
        at, loaded = total * width, []
        for (low_bits, low, high), count in ((lists[:3], n), (lists[3:], n - nulls)):
            loaded.append(EliasFano(count, low_bits, np.frombuffer(file.read_at(low, at), np.uint8), np.frombuffer(file.read_at(high, at + low), np.uint8)))
            at += low + high
        ends, keys = loaded
        first, begin = 0, 0
        while first < n:
            some = ends.select(first, first + 4096)
            some = some[:max(1, np.searchsorted(some, begin + READ_IDS, "right"))]
            bounds = np.concatenate(([begin], some))
            ids = np.frombuffer(file.read_at(int(some[-1] - begin) * width, begin * width), f"<u{width}")
            last = first + len(some)
            own = keys.select(max(0, first - nulls), max(0, last - nulls)) + least
            doc_id = pa.concat_arrays([pa.nulls(len(some) - len(own), pa.int64()), pa.array(own, pa.int64())])
            yield pa.record_batch([doc_id, bounds[:-1] + before, np.diff(bounds), id_checksums(ids, bounds - begin)], ["doc_id", "start", "n_tokens", "ids_crc32"])
            first, begin = last, int(some[-1])
