"""Compact binary encodings for shuffling integer lists and record batches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tillroll.llm.arrays import to_binary_array, to_byte_buffers, lengths_to_offsets


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split each integer list into byte planes and compress it with Zstandard.

    Small values shrink to a few bits each, far smaller than with the shuffle codec alone.
    """
    planes = values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [
        compress(planes[:, start:stop].tobytes()) for start, stop in pairwise(offsets)
    ]
    return pa.array(packed, pa.binary())


def unpack_numbers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_numbers`` into values and offsets."""
    decompressed = map(zstandard.ZstdDecompressor().decompress, column.to_pylist())
    chunks = [
        np.frombuffer(planes, np.uint8).reshape(8, -1).T for planes in decompressed
    ]
    offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
    values = np.empty((offsets[-1], 8), np.uint8)
    for start, chunk in zip(offsets, chunks):
        values[start : start + len(chunk)] = chunk
    return values.view("<i8").ravel(), offsets


def pack_ascending(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Pack non-empty ascending hash lists as delta-encoded high 32 bits and raw low 32 bits."""
    high_bits = values >> 32
    deltas = np.diff(high_bits, prepend=0)
    deltas[offsets[:-1]] = high_bits[offsets[:-1]]
    return pack_numbers(deltas, offsets), to_binary_array(values.astype("<u4"), offsets)


def unpack_ascending(
    high_bits: pa.ChunkedArray, low_bits: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_ascending`` into values and offsets."""
    values, offsets = unpack_numbers(high_bits)
    for start, stop in pairwise(offsets):
        values[start:stop] = values[start:stop].cumsum() << 32
    values |= to_byte_buffers(low_bits)[0].view("<u4")
    return values, offsets


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
