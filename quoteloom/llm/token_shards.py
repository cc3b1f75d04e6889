"""The shard file format of a token store.

A shard contains one zstandard frame per document, followed by an index with one entry per document
and a footer. Each frame holds the document's token ids as little-endian integers. Frames are
compressed independently with the store's shared dictionary, which keeps short documents small while
allowing random access.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import numpy as np
import zstandard
from pyarrow import fs

MAGIC = b"QLTOKEN1"
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
# Footer fields: dictionary SHA-256, bytes per token id, document count, magic bytes.
FOOTER = "<32sBQ8s"
FOOTER_BYTES = struct.calcsize(FOOTER)

Document = tuple[int | None, np.ndarray]


def open_filesystem(folder: str) -> fs.FileSystem:
    """Return a PyArrow filesystem rooted at ``folder``, a Spark-style path or URI."""
    uri = urlsplit(folder)
    if uri.scheme in ("", "file"):
        return fs.SubTreeFileSystem(uri.path, fs.LocalFileSystem())
    base_fs, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, base_fs)


class ShardFiles:
    """Reads and writes the shards in one folder, using a shared compression dictionary."""

    def __init__(self, folder: str, dictionary: bytes) -> None:
        self._files = open_filesystem(folder)
        self._dictionary = zstandard.ZstdCompressionDict(dictionary)
        self._digest = hashlib.sha256(dictionary).digest()

    def write(
        self, name: str, documents: Iterable[Document], id_bytes: int, max_bytes: int
    ) -> np.ndarray:
        """Write documents until their frames reach ``max_bytes``, and return the shard's index."""
        compressor = zstandard.ZstdCompressor(
            dict_data=self._dictionary, write_checksum=True, write_dict_id=False
        )
        entries, offset = [], 0
        with self._files.open_output_stream(name, None, buffer_size=1 << 20) as shard:
            for doc_id, ids in documents:
                size = shard.write(
                    compressor.compress(ids.astype(f"<u{id_bytes}").tobytes())
                )
                entries.append(
                    (doc_id or 0, doc_id is not None, offset, size, len(ids))
                )
                offset += size
                if offset >= max_bytes:
                    break
            index = np.array(entries, INDEX_ENTRY)
            shard.write(index.tobytes())
            shard.write(struct.pack(FOOTER, self._digest, id_bytes, len(index), MAGIC))
        return index

    def read(
        self, name: str, doc_ids: list[int] | None = None
    ) -> Iterator[tuple[int, Document]]:
        """Yield (token offset in the shard, document) pairs, optionally filtered by ``doc_ids``."""
        decompressor = zstandard.ZstdDecompressor(dict_data=self._dictionary)
        with self._files.open_input_file(name) as shard:
            end = shard.size() - FOOTER_BYTES
            digest, id_bytes, count, magic = struct.unpack(
                FOOTER, shard.read_at(FOOTER_BYTES, end)
            )
            if magic != MAGIC:
                raise ValueError(f"{name} is not a complete token shard")
            if digest != self._digest:
                raise ValueError(f"{name} was written with another dictionary")
            index_size = count * INDEX_ENTRY.itemsize
            index = np.frombuffer(
                shard.read_at(index_size, end - index_size), INDEX_ENTRY
            )
            starts = np.cumsum(index["n_tokens"], dtype=np.int64) - index["n_tokens"]
            if doc_ids is not None:
                is_requested = index["has_id"] & np.isin(index["doc_id"], doc_ids)
                index, starts = index[is_requested], starts[is_requested]
            for start, (doc_id, has_id, offset, size, _) in zip(
                starts.tolist(), index.tolist()
            ):
                content = decompressor.decompress(shard.read_at(size, offset))
                yield start, (
                    doc_id if has_id else None,
                    np.frombuffer(content, f"<u{id_bytes}"),
                )
