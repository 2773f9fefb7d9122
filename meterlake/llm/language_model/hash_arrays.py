"""A read-only map from 64-bit hashes to integer rows, stored as memory-mapped sorted arrays.

The highest bits of a hash select the shard file and the next bits select a slot in its directory.
Only the following `tail_bytes` bytes (the tail) are stored. Each file contains a header of five
int64 values (entry count, directory bits, distinct value rows, values per row, bytes per code), the
distinct value rows as int64, the sorted tails, the directory as uint32, and the dictionary code of
each entry's value row.
"""

import os
import shutil
import tempfile
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from meterlake.llm.common.arrays import (
    hash_to_bucket,
    hash_rows,
    downcast_unsigned,
    counts_to_offsets,
    run_offsets,
)
from meterlake.llm.common.storage import resolve_filesystem, new_file, open_file

_ENTRIES_PER_SLOT_BITS = 3
# Operating systems limit the number of memory mappings per process, commonly to 65,530.
_MAX_OPEN_SHARDS = 1 << 15


class Shard(NamedTuple):
    """The arrays stored in one shard file."""

    values: np.ndarray
    tails: np.ndarray
    directory: np.ndarray
    codes: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of matching keys, given with shard bits shifted out."""
        directory_bits = (len(self.directory) - 1).bit_length() - 1
        slots, tails = _slots_and_tails(keys, directory_bits, self.tails.dtype)
        positions = self.directory.take(slots).astype(np.int64)
        last_positions = self.directory.take(slots + 1).astype(np.int64) - 1
        for bit in reversed(
            range(int((last_positions - positions).max(initial=0)).bit_length())
        ):
            probes = np.minimum(positions + ((1 << bit) - 1), last_positions)
            positions += (self.tails.take(probes) < tails) * (1 << bit)
        found = np.flatnonzero(
            (positions <= last_positions)
            & (self.tails.take(positions, mode="clip") == tails)
        )
        return found, self.values.take(self.codes.take(positions[found]), axis=0)


@dataclass(frozen=True)
class HashArrays:
    """A hash map stored as `2 ** shard_bits` files in `folder`, with `width` values per hash.

    With 4-byte tails, the false positive rate is about one in 500 million.
    """

    folder: str
    shard_bits: int
    width: int
    tail_bytes: int

    @property
    def shards(self) -> int:
        """The number of shards, including empty ones, which have no file."""
        return 1 << self.shard_bits

    def write_shard(self, keys: np.ndarray, *columns: np.ndarray) -> None:
        """Write all keys and values of one shard. `keys` must be sorted in ascending order."""
        directory_bits = max(len(keys).bit_length() - _ENTRIES_PER_SLOT_BITS, 0)
        local_keys = keys << np.uint64(self.shard_bits)
        slots, tails = _slots_and_tails(
            local_keys, directory_bits, np.dtype(f"<u{self.tail_bytes}")
        )
        directory = counts_to_offsets(
            np.bincount(slots, minlength=1 << directory_bits)
        ).astype("<u4")
        unique_hashes, codes = np.unique(hash_rows(*columns), return_inverse=True)
        row_indices = np.empty(len(unique_hashes), np.int64)
        row_indices[codes] = np.arange(len(codes))
        values = np.column_stack(
            [column[row_indices].astype("<i8") for column in columns]
        )
        codes = downcast_unsigned(codes)
        header = np.array(
            [len(keys), directory_bits, *values.shape, codes.itemsize], "<i8"
        )
        with new_file(self._path(hash_to_bucket(keys[:1], self.shards)[0])) as stream:
            for section in (header, values, tails, directory, codes):
                stream.write(section.tobytes())

    def shard(self, shard_id: int) -> Shard | None:
        """Memory-map a shard, or return None if it is empty. Workers on a host share its pages."""
        return _open_shard(self._path(shard_id), self.tail_bytes)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value row for each key, or zeros if missing. Files are read sequentially."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        shard_ids = hash_to_bucket(unique_keys, self.shards)
        local_keys = unique_keys << np.uint64(self.shard_bits)
        values = np.zeros((len(unique_keys), self.width), np.int64)
        for start, end in pairwise(run_offsets(shard_ids).tolist()):
            if shard := self.shard(shard_ids[start]):
                found, rows = shard.find(local_keys[start:end])
                values[start + found] = rows
        return values.take(inverse, axis=0)

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id:08x}.bin"


def _slots_and_tails(
    keys: np.ndarray, directory_bits: int, tail_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    tails = keys << np.uint64(directory_bits) >> np.uint64(64 - 8 * tail_dtype.itemsize)
    return hash_to_bucket(keys, 1 << directory_bits), tails.astype(tail_dtype)


@lru_cache(maxsize=_MAX_OPEN_SHARDS)
def _open_shard(path: str, tail_bytes: int) -> Shard | None:
    if (buffer := _memory_map(path)) is None:
        return None
    reader = pa.BufferReader(buffer)

    def read_section(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            reader.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
        )

    num_entries, directory_bits, num_rows, width, code_bytes = read_section(
        "<i8", 5
    ).tolist()
    return Shard(
        values=read_section("<i8", num_rows * width).reshape(num_rows, width),
        tails=read_section(f"<u{tail_bytes}", num_entries),
        directory=read_section("<u4", (1 << directory_bits) + 1),
        codes=read_section(f"<u{code_bytes}", num_entries),
    )


def _memory_map(path: str) -> pa.Buffer | None:
    """Memory-map a local file in place, or a remote file through an unlinked temporary copy."""
    filesystem, fs_path = resolve_filesystem(path)
    if not filesystem.get_file_info(fs_path).is_file:
        if (
            filesystem.get_file_info(os.path.dirname(fs_path)).type
            == fs.FileType.NotFound
        ):
            raise FileNotFoundError(f"this machine does not see the folder of {path}")
        return None
    if isinstance(filesystem, fs.LocalFileSystem):
        with pa.memory_map(fs_path) as mapping:
            return mapping.read_buffer()
    with tempfile.NamedTemporaryFile() as local_copy, open_file(path) as remote_file:
        shutil.copyfileobj(remote_file, local_copy)
        local_copy.flush()
        with pa.memory_map(local_copy.name) as mapping:
            return mapping.read_buffer()
