"""Token file format: a sequence of frames, each containing a batch of complete documents.

All integers are little-endian. Frame layout:

    4 bytes           magic bytes "MLT1"
    3 x int64         document count, token count and data size in bytes
    documents x int64 document ids
    documents x uint8 null mask (1 where the id is null)
    documents x int64 token count per document
    tokens / 4 bytes  control bytes (the last may be partially filled)
    data bytes        frequency rank of each token
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from meterlake.llm.token_files import coding

_MAGIC_BYTES = b"MLT1"
_HEADER = struct.Struct("<4s3q")


class Frame(NamedTuple):
    """A batch of documents: their ids, token counts and concatenated token ranks."""

    doc_ids: pa.Array
    counts: np.ndarray
    ranks: np.ndarray


def write_frame(stream: BinaryIO, frame: Frame) -> None:
    """Append one frame to a token file."""
    control, data = coding.encode(frame.ranks)
    doc_ids = frame.doc_ids.fill_null(0).to_numpy().astype("<i8")
    is_null = frame.doc_ids.is_null().to_numpy(zero_copy_only=False)
    stream.write(_HEADER.pack(_MAGIC_BYTES, len(doc_ids), len(frame.ranks), len(data)))
    for section in (doc_ids, is_null, frame.counts.astype("<i8"), control, data):
        stream.write(section.tobytes())


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield the frames of a token file. Raises `ValueError` if it is truncated or invalid."""

    def read_section(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC_BYTES):
            raise ValueError("not a frame of a token file")
        _, num_documents, num_tokens, num_data_bytes = _HEADER.unpack(header)
        doc_ids = pa.array(
            read_section("<i8", num_documents), mask=read_section("?", num_documents)
        )
        counts = read_section("<i8", num_documents)
        control = read_section("u1", -(-num_tokens // 4))
        data = read_section("u1", num_data_bytes)
        yield Frame(doc_ids, counts, coding.decode(control, data, num_tokens))
