"""Digests of every document's token ids and of the text that they decode to."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.byte_bpe import codec_of, text_slices, tokenizer_from_ranks


def digest_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every text in one pass, so that ids never leave the task.

    Returns doc_id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes). Null counts as the empty text; repeated rows are
    answered one by one.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(tokenizer_json)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in text_slices(batches):
            counts, of_ids, of_text = [], [], []
            for ids in codec.encode(batch.column(1)):
                counts.append(len(ids))
                of_ids.append(sha(" ".join(map(str, ids.tolist())).encode()))
                of_text.append(sha(codec.decode(ids)))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digests, schema)


def token_digests(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document, for comparing corpora and tokenizers."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_tokens(spark.read.parquet(f"{source}/documents.parquet"), tokenizer_from_ranks(f"{folder}/byte_bpe_50k.tiktoken"))
