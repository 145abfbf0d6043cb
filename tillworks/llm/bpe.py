"""BPE encoding and decoding, with long texts encoded in parallel by tree concatenation."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import chunked_udf, null_to_empty, other_columns
from tillworks.llm.kernels import subwords
from tillworks.llm.vocabularies import read_vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
LEAF_CHARS = 32_768


def encode(
    docs_df: DataFrame, tokenizer: str = TOKENIZER_FILE, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching the tokenizers library's full-text encoding.

    Texts longer than ``leaf_chars`` are recursively bisected into leaves, which are encoded in
    separate tasks. Leaves are merged bottom-up by re-encoding a growing window around each boundary
    until it matches the tokens on both sides. Shorter texts are single leaves and are not shuffled.

    No special tokens are added, but any already in the text map to their ids. Each input row
    produces one output row. Null or empty text has no ids, and invalid UTF-8 is treated as U+FFFD.
    """
    return _encode(docs_df, tokenizer, leaf_chars, and_back=False)


def round_trip(
    docs_df: DataFrame, tokenizer: str = TOKENIZER_FILE, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    return _encode(docs_df, tokenizer, leaf_chars, and_back=True)


def decode(encoded_df: DataFrame, tokenizer: str = TOKENIZER_FILE) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``, matching the tokenizers library.

    Special tokens are preserved. Null and unknown ids are skipped, and a null array counts as empty.
    """
    decode_udf = chunked_udf(
        subwords.Codec(read_vocabulary(tokenizer)).decode, "string"
    )
    return encoded_df.select(
        *other_columns(encoded_df, "text"), decode_udf("token_ids").alias("text")
    )


def _encode(
    docs_df: DataFrame, tokenizer: str, leaf_chars: int, and_back: bool
) -> DataFrame:
    def apply_kernel(kernel: Callable, input_col: Column) -> Column:
        schema = (
            "token_ids array<int>, text string" if and_back else "token_ids array<int>"
        )
        return chunked_udf(
            lambda batch: codec.results(kernel(batch), and_back), schema
        )(input_col)

    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    codec = subwords.Codec(read_vocabulary(tokenizer))
    split_udf = chunked_udf(partial(subwords.halves, leaf_chars), "array<string>")
    encoded_leaf = F.struct(
        "place", "text", chunked_udf(codec.encode, "array<int>")("text").alias("ids")
    )
    passthrough = F.struct(*other_columns(docs_df, "text", "token_ids")).alias("row")
    text = F.make_valid_utf8(null_to_empty("text"))
    is_long = F.octet_length(null_to_empty("text")) > leaf_chars
    leaves_df = (
        docs_df.filter(is_long)
        .select(_text_key(), F.posexplode(split_udf(text)).alias("place", "text"))
        .distinct()
        .withColumn("leaf", encoded_leaf)
        .groupBy("identity")
        .agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
    )
    long_docs_df = (
        docs_df.filter(is_long)
        .select(passthrough, _text_key())
        .join(leaves_df, "identity")
        .select(
            "row", apply_kernel(codec.concatenate, F.col("leaves")).alias("results")
        )
    )
    short_docs_df = docs_df.filter(~is_long).select(
        passthrough, apply_kernel(codec.encode, text).alias("results")
    )
    return short_docs_df.unionByName(long_docs_df).select(
        "row.*", F.inline(F.array("results"))
    )


def _text_key() -> Column:
    """Build the join key for long texts. Includes ``doc_id`` to avoid skew from duplicate texts."""
    id_and_text = F.concat_ws(
        " ", null_to_empty(F.col("doc_id").cast("string")), "text"
    )
    return F.sha2(id_and_text, 256).alias("identity")
