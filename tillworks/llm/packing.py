"""Pack token ids into training sequences using best-fit decreasing bin packing.

Unlike concatenating and chunking, this splits only documents that exceed the sequence length. See
Ding et al. 2024, "Fewer truncations improve language modeling".
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import null_to_empty
from tillworks.llm.kernels.best_fit import Packer
from tillworks.llm.vocabularies import read_vocabulary

TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 1 << 22

SEQUENCE_SCHEMA = (
    "shard long, row int, length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


def pack_sequences(
    docs: DataFrame,
    length: int = SEQUENCE_LENGTH,
    tokenizer: str = TOKENIZER,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, keyed by ``shard`` and ``row``.

    Each document ends with an EOS token (the first id beyond the vocabulary), which also pads each
    sequence after its ``n_tokens``. Documents longer than ``length`` are split into full sequences
    plus a remainder, so no tokens are dropped.

    - ``input_ids`` and ``position_ids`` are little-endian uint16 if all values fit, otherwise
      uint32. Positions reset to 0 for each segment and are 0 in the padding.
    - ``cu_seqlens`` holds 0 and each segment's end offset, as variable-length attention expects.
    - ``doc_ids`` and ``doc_offsets`` give each segment's source document and token offset.

    A shard holds about ``shard_tokens`` consecutive tokens from one partition, so no shuffle is
    needed and a premixed input order carries over to the shards. Every input row is packed,
    including duplicates and rows with a null id. Null or empty text yields only the EOS token.
    """
    if min(length, shard_tokens) < 1:
        raise ValueError("length and shard_tokens must be positive")
    text = F.make_valid_utf8(null_to_empty("text"))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )
    return texts.mapInArrow(
        Packer(read_vocabulary(tokenizer), length, shard_tokens), SEQUENCE_SCHEMA
    )


def write_sequences(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back."""
    sequences.write.option("parquet.enable.dictionary", False).parquet(
        output_dir, compression="zstd"
    )
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(output_dir)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` of a non-empty table into a matrix for training."""
    itemsize = len(sequences[column][0].as_py()) // sequences["length"][0].as_py()
    packed = b"".join(sequences[column].to_pylist())
    return np.frombuffer(packed, f"<u{itemsize}").reshape(len(sequences), -1)
