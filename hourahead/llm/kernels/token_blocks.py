"""The binary block format for token files. All integers are little-endian.

    header     MAGIC; then as uint64: the block's part number, its token offset within that part,
               and its document, control byte and data byte counts
    documents  for each: doc_id as int64, one byte that is 1 if the id is null, n_tokens as uint32
    control    Stream VByte control bytes; each document is padded to a multiple of four ranks
    data       Stream VByte data bytes
    trailer    the CRC-32 of all the above as uint32, then END_MARKER

Tokens are encoded by frequency rank rather than by id, so most take a single byte.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourahead.llm.kernels.arrays import (
    as_binaries,
    as_lists,
    flat_bytes,
    flat_items,
    lengths_to_offsets,
    positions_within_runs,
    slice_by_size,
)
from hourahead.llm.kernels.vbyte import GROUP_SIZE, GROUP_BYTES, decode, encode

MAGIC = b"TOKBLK01"
END_MARKER = b"\n"
_ENCODED_FIELDS = "control binary, data binary, n_tokens long"
STAGED_SCHEMA = f"{_ENCODED_FIELDS}, tally array<struct<id int, count long>>"
BLOCK_SCHEMA = "part int, end long, is_last boolean, block binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, record binary"
# Exclusive upper bound on token ids, which limits the size of the rank table sent to tasks.
ID_LIMIT = 1 << 24

_HEADER, _CHECKSUM = "<8s5Q", "<I"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")]
)


def stage_documents(end_id: int | None, id_lists: pa.Array) -> pa.StructArray:
    """Append `end_id`, if given, to each list and encode the unranked ids as `STAGED_SCHEMA` rows.

    The first row's `tally` holds the id counts for the whole batch, with invalid ids under -1.
    """
    ids, offsets = flat_items(id_lists)
    if end_id is not None:
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
    counts = np.bincount(np.where(ids.view(np.uint32) < ID_LIMIT, ids + 1, 0))
    nonzero_bins = np.flatnonzero(counts).astype(np.int32)
    id_counts = pa.StructArray.from_arrays(
        [nonzero_bins - 1, counts[nonzero_bins]], ["id", "count"]
    )

    lengths = np.diff(offsets)
    control, data = encode(
        np.insert(ids, np.repeat(offsets[1:], -lengths % GROUP_SIZE), 0)
    )
    id_count_lists = as_lists(
        id_counts, np.where(np.arange(len(offsets)), len(id_counts), 0)
    )
    fields = [*_split_by_document(control, data, lengths), lengths, id_count_lists]
    return pa.StructArray.from_arrays(fields, ["control", "data", "n_tokens", "tally"])


def build_blocks(
    rank_of_id: np.ndarray, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank-encode one part's staged documents and pack them, in order, into `BLOCK_SCHEMA` rows."""
    end, pending_block = 0, None
    for batch in batches:
        lengths = batch["n_tokens"].to_numpy()
        for row_slice in slice_by_size(lengths, block_tokens):
            if pending_block:
                yield _block_row(*pending_block, is_last=False)
            part, start = batch["part"][0].as_py(), end
            end += int(lengths[row_slice].sum())
            pending_block = part, end, _block(batch[row_slice], rank_of_id, part, start)
    if pending_block:
        yield _block_row(*pending_block, is_last=True)


def split_blocks(
    part_starts: Mapping[int, int], files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each file's `content` into `DOCUMENT_SCHEMA` rows without decoding the tokens.

    A document's `record` is its token count as uint32, followed by its control and data bytes.
    """
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            remaining = np.frombuffer(content.as_buffer(), np.uint8)
            while len(remaining):
                try:
                    documents, remaining = _split_block(remaining, part_starts)
                except (ValueError, struct.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error
                yield documents


def decode_records(id_of_rank: np.ndarray, records: pa.Array) -> pa.ListArray:
    """Decode each record into a list of token ids."""
    content, offsets = flat_bytes(records)
    lengths = (
        content[offsets[:-1, None] + np.arange(4)].view("<u4").ravel().astype(np.int64)
    )
    padding = -lengths % GROUP_SIZE
    control_starts = offsets[:-1] + 4
    data_starts = control_starts + (lengths + padding) // GROUP_SIZE
    sections = np.split(
        content, np.column_stack([control_starts, data_starts, offsets[1:]]).ravel()
    )
    ranks = decode(np.concatenate(sections[1::3]), np.concatenate(sections[2::3]))
    pad_indices = (
        np.repeat(np.cumsum(lengths + padding), padding)
        - 1
        - positions_within_runs(padding)
    )
    return as_lists(
        id_of_rank.take(np.delete(ranks, pad_indices)), lengths_to_offsets(lengths)
    )


def _split_by_document(
    control: np.ndarray, data: np.ndarray, lengths: np.ndarray
) -> list[pa.Array]:
    control_offsets = lengths_to_offsets(-(-lengths // GROUP_SIZE))
    data_offsets = lengths_to_offsets(GROUP_BYTES.take(control))[control_offsets]
    return [as_binaries(control, control_offsets), as_binaries(data, data_offsets)]


def _block(
    documents: pa.RecordBatch, rank_of_id: np.ndarray, part: int, start: int
) -> bytes:
    entries = np.empty(len(documents), _INDEX_ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0)
    entries["is_null"] = documents["doc_id"].is_null()
    entries["n_tokens"] = documents["n_tokens"]
    ids = decode(*(flat_bytes(documents[name])[0] for name in ("control", "data")))
    control, data = encode(rank_of_id.take(ids))
    header = struct.pack(
        _HEADER, MAGIC, part, start, len(entries), len(control), len(data)
    )
    body = b"".join([header, entries.tobytes(), control, data])
    return body + struct.pack(_CHECKSUM, zlib.crc32(body))


def _block_row(part: int, end: int, block: bytes, is_last: bool) -> pa.RecordBatch:
    columns = {"end": [end], "is_last": [is_last], "block": [block]}
    return pa.record_batch({"part": pa.array([part], pa.int32()), **columns})


def _split_block(
    content: np.ndarray, part_starts: Mapping[int, int]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Parse the first block, returning its documents and the remaining bytes."""
    magic, part, start, n_documents, n_control, n_data = struct.unpack_from(
        _HEADER, content
    )
    if magic != MAGIC:
        raise ValueError("this is no block of tokens")
    sizes = [
        struct.calcsize(_HEADER),
        n_documents * _INDEX_ENTRY_DTYPE.itemsize,
        n_control,
        n_data,
    ]
    section_ends = np.cumsum(sizes).tolist()
    if struct.unpack_from(_CHECKSUM, content, section_ends[-1]) != (
        zlib.crc32(content[: section_ends[-1]]),
    ):
        raise ValueError("a block's checksum is wrong")
    _, entries, control, data, remaining = np.split(content, section_ends)

    entries = entries.view(_INDEX_ENTRY_DTYPE)
    lengths = entries["n_tokens"].astype(np.int64)
    length_prefixes = as_binaries(lengths.astype("<u4"), 4 * np.arange(n_documents + 1))
    documents = {
        "doc_id": pa.array(entries["doc_id"].copy(), mask=entries["is_null"].copy()),
        "start": part_starts[part] + start + lengths_to_offsets(lengths)[:-1],
        "n_tokens": lengths,
        "record": pc.binary_join_element_wise(
            length_prefixes, *_split_by_document(control, data, lengths), b""
        ),
    }
    return (
        pa.record_batch(documents),
        remaining[struct.calcsize(_CHECKSUM) + len(END_MARKER) :],
    )
