"""Language identification with error-correcting output codes over byte n-grams.

Every language gets a codeword of bits. For each bit a binary classifier tells the languages with
a 1 from those with a 0, from how often they use each n-gram. The bits read off a text rarely all
fit one codeword; loss-weighted decoding picks the nearest, weighing each bit by how well its
classifier separates the languages. A text about as near to a second codeword is ambiguous.

Spark counts n-grams over all labelled texts, so the model is a table of (language, n-gram bucket)
counts whose size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.texts import Block, lower_ascii, rows_where, text_blocks

BUCKETS = 1 << 14
"""N-gram buckets: byte pairs and byte triples are hashed into them."""

UNKNOWN = "und"

AMBIGUOUS_SCORE = 0.55
"""Below this share of the decoding weight the best language does not stand out from the next."""

_LETTER_OR_SPACE = np.full(256, 32, np.uint8)
_LETTER_OR_SPACE[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER_OR_SPACE[128:] = np.arange(128, 256)


def ngram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte pair and the byte triple that end at each byte of a block.

    Case is folded for ASCII and Latin-1 letters, and everything in ASCII that is no letter is a
    space. The first bytes of a row see a space before them.
    """
    data = lower_ascii(block.data)
    upper = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E)
    data = _LETTER_OR_SPACE[data + np.where(upper, 32, 0).astype(np.uint8)].astype(np.uint32)
    before = np.append(np.uint32(32), data[:-1])
    first = block.ends[:-1][block.ends[:-1] < len(data)]
    before[first] = 32
    earlier = np.append(np.uint32(32), before[:-1])
    earlier[first] = 32
    pairs = before * np.uint32(256) + data
    triples = pairs + earlier * np.uint32(65536) + np.uint32(1 << 24)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return (pairs * np.uint32(2654435761)) >> shift, (triples * np.uint32(2654435761)) >> shift


def count_ngrams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How often the texts of each language use each bucket: lang, bucket, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for block in text_blocks(batch.column(0)):
                own = langs[block.first : block.last]
                buckets = ngram_buckets(block)
                for lang in set(own):
                    chosen = np.repeat(own == lang, np.diff(block.ends))
                    total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    for kind in buckets:
                        total += np.bincount(kind[chosen], minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
                ["lang", "bucket", "n"],
            )

    labelled = docs.select(text_col, lang_col).filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = labelled.mapInArrow(counted, "lang string, bucket int, n bigint")
    return counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 per language, every two rows far apart and no column constant.

    Up to six languages get the exhaustive code (every way to split them in two); more get the
    best of many random codes of a length that grows with their logarithm.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    random, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(languages)))
    tries = (np.where(random.random((languages, bits)) < 0.5, 1.0, -1.0) for _ in range(200))
    usable = [code for code in tries if (np.abs(code.sum(0)) < languages).all()]
    return max(usable, key=lambda code: -np.max(code @ code.T - bits * np.eye(languages)))


@dataclass
class LanguageModel:
    """Codewords of the languages, and for each bit a weight per bucket and a say in decoding."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    says: np.ndarray

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's nearest codeword, and its share of the decoding weight."""
        buckets = ngram_buckets(block)
        sizes = np.diff(block.ends)
        filled = np.flatnonzero(sizes)
        margins = np.zeros((len(sizes), self.code.shape[1]), np.float64)
        if len(filled):
            for kind in buckets:
                margins[filled] += np.add.reduceat(self.weights[kind], block.ends[:-1][filled], axis=0)
        margins /= np.maximum(sizes, 1)[:, None]
        margins *= np.minimum(sizes, 60)[:, None] / 20
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.says
        best = losses.argmin(1)
        shares = np.exp(losses.min(1)[:, None] - losses)
        return best, 1 / shares.sum(1)

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, or ``und`` with score 0."""
        names = np.array([*self.languages, UNKNOWN], object)
        best, scores = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if self.languages:
            for block in text_blocks(texts):
                best[block.first : block.last], scores[block.first : block.last] = self.predict(block)
            lettered = np.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], bool)
            best[~lettered], scores[~lettered] = len(names) - 1, 0
        return names[best], scores


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the bit classifiers to all rows of ``docs`` with a text and a language."""
    counts = count_ngrams(docs, text_col, lang_col).toPandas()
    languages = sorted(counts["lang"].unique())
    use = np.zeros((len(languages), BUCKETS))
    use[counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), counts["bucket"]] = counts["n"]
    use = (use + 0.5) / (use + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages))
    weights, says = np.zeros((BUCKETS, code.shape[1]), np.float32), np.ones(code.shape[1])
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        ones, zeros = use[code[:, bit] > 0].mean(0), use[code[:, bit] < 0].mean(0)
        weights[:, bit] = np.log(ones / zeros)
        says[bit] = ((ones - zeros) * np.log(ones / zeros)).sum()
    return LanguageModel(languages, code, weights, says / says.mean() if len(languages) > 1 else says)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: id, ``lang_pred``, ``score`` and ``ambiguous``.

    A null text, one without any letter, and every text under a model without languages get
    ``und`` with score 0. The score is 1 when no other language comes near. Repeated rows are
    answered one by one; other columns, whatever their names, are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: buckets x code bits

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.identify(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < AMBIGUOUS_SCORE)],
                ["id", "lang_pred", "score", "ambiguous"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(identified, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` written in some language, all columns unchanged. Texts in two languages
    stay; only texts that are ``und`` go."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows_where(docs, lambda texts: shared.value.identify(texts)[0] != UNKNOWN)


def held_out(id_col: str = "doc_id"):
    """True for the quarter of documents that models are tested on and never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, by a model of the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
