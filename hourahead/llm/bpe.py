"""Byte-pair encoding (BPE) and decoding using the vocabulary from a tokenizer JSON file.

The file can be on any filesystem Spark supports. It is read once and shipped with the tasks, with
no shuffle. No special tokens are added, and the file's truncation and padding settings are ignored.
Only byte-level BPE tokenizers that split on word boundaries are supported; others raise ValueError.
"""

import json
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourahead.llm.documents import apply_kernel, valid_utf8_text
from hourahead.llm.kernels.chunks import TextEncoder
from hourahead.llm.kernels.digests import ROUND_TRIP_SCHEMA, compute_round_trip_digests
from hourahead.llm.kernels.vocabulary import Decoder, LibraryModel, SpeculativeModel
from hourahead.llm.kernels.words import WordSplitter
from hourahead.storage import files

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# Covers every type of split boundary; used to check that a tokenizer is compatible.
_PROBE_TEXT = "It's 12.5, or  so!?\n\nNext: ÉTÉ;\tdone \n x.com well-known iPhone"


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` using speculative encoding. Null or empty text yields an empty array.

    Greedy longest-match proposes each word's tokens, adjacent pairs are verified in bulk, and only
    words that fail fall back to iterative BPE merges. The ids match the `tokenizers` library.
    """
    return _encode(docs, tokenizer_path, SpeculativeModel)


def encode_with_library(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Like `encode`, but use the BPE implementation from the `tokenizers` library."""
    return _encode(docs, tokenizer_path, LibraryModel)


def decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, preserving special tokens.

    A null array yields an empty string. Null and unknown ids are skipped.
    """
    decoder = Decoder(_read_spec(docs.sparkSession, tokenizer_path))
    text = apply_kernel(lambda: decoder.decode, F.col("token_ids"), "string")
    return docs.withColumn("decoded", text)


def decode_to_digests(
    docs: DataFrame, tokenizer_path: str, *, keep_ids: bool = True
) -> DataFrame:
    """Like `decode`, but add only `n_tokens`, `ids_sha256` and `decoded_sha256`.

    The digests are enough to compare runs or tokenizers. Called directly after `encode`, this runs
    in the same Python worker and avoids transferring the decoded corpus back to the JVM. Ids are
    hashed as little-endian 32-bit integers and text as UTF-8. Drops `token_ids` unless `keep_ids`.
    """
    decoder = Decoder(_read_spec(docs.sparkSession, tokenizer_path))
    kernel = partial(compute_round_trip_digests, decoder.decode, keep_ids)
    schema = (
        f"token_ids array<int>, {ROUND_TRIP_SCHEMA}" if keep_ids else ROUND_TRIP_SCHEMA
    )
    digests = apply_kernel(
        lambda: kernel, F.col("token_ids").cast("array<int>"), schema
    )
    # Name the struct after one of its fields to avoid colliding with another column.
    struct_df = docs.withColumn("n_tokens", digests).drop("token_ids")
    field_names = struct_df.schema["n_tokens"].dataType.names
    return struct_df.withColumns(
        {name: F.col("n_tokens")[name] for name in field_names}
    )


def _encode(docs: DataFrame, tokenizer_path: str, model_class: type) -> DataFrame:
    spec = _read_spec(docs.sparkSession, tokenizer_path)
    make_encoder = partial(TextEncoder, WordSplitter(spec), model_class(spec).encode)

    probe = _PROBE_TEXT + "".join(
        "  {content}  a{content}.".format(**t) for t in spec["added_tokens"]
    )
    expected = Tokenizer.from_str(json.dumps(spec)).encode(
        probe, add_special_tokens=False
    )
    if make_encoder()(pa.array([probe])).to_pylist() != [expected.ids]:
        raise ValueError("this tokenizer does not split texts at words")
    return docs.withColumn(
        "token_ids", apply_kernel(make_encoder, valid_utf8_text(), "array<int>")
    )


def _read_spec(spark: SparkSession, path: str) -> dict:
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    spec = json.loads(files.read_text(spark, path)) | {
        "truncation": None,
        "padding": None,
    }

    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    types = (
        spec["model"]["type"],
        last_step["type"],
        (spec["decoder"] or last_step)["type"],
    )
    if types != ("BPE", "ByteLevel", "ByteLevel"):
        raise ValueError("only byte-level BPE tokenizers are supported")
    token_options = _UNSUPPORTED_TOKEN_OPTIONS + ("normalized",) * bool(
        spec["normalizer"]
    )
    unsupported = [opt for opt in _UNSUPPORTED_OPTIONS if spec["model"].get(opt)]
    unsupported += [
        opt for opt in token_options if any(t[opt] for t in spec["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
    return spec
