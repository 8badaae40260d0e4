"""Token totals of a corpus, kept up to date by signed changes.

Totals by source, language and tokenizer version are additive, so a batch of
changes is reduced to one small table of differences: inserted documents count
up, deleted ones down, and a revised count is its old value down and its new
one up. A batch is committed under its own id; committing it again changes
nothing. Totals are the sum over committed batches.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import shared_path, stored, table

#: How the rank files' vocabulary splits text before merging byte pairs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

KEYS = ["source", "lang", "tokenizer"]
_CHANGE_TYPE = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"

_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str, ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer for a rank file's content, built once per worker process."""
    if name not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    return _encodings[name]


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``tokenizer`` (the rank file's name) and ``tokens``.

    The file is read once and sent to the executors; it may have 64 MB at most.
    Null texts have no tokens. Control strings in a text are ordinary text.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        ranks = file.read(MAX_VOCABULARY_BYTES + 1)
    if len(ranks) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocabulary_path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    name = os.path.basename(vocabulary_path)
    shipped = spark.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(name, shipped.value).encode_ordinary
        for batch in batches:
            counts = [len(encode(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(counts, pa.int64())], ["record", "tokens"])

    kept = [c for c in docs.columns if c != text_col]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"), F.col(text_col).alias("text"))
    schema = f"record {packed.schema['record'].dataType.simpleString()}, tokens long"
    return packed.mapInArrow(count, schema).select("record.*", F.lit(name).alias("tokenizer"), "tokens")


class TokenTotals:
    """Totals kept below ``path``, a folder that this class alone writes to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def commit(self, batch: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> None:
        """Apply a batch of changes once, however often and by how many writers it is committed.

        Both frames have source, lang, tokenizer and tokens, a row per
        document; a revised document is in both, with its old and new count.
        Nulls are groups of their own, and a null count is 0.
        """
        sides = [(frame, sign) for frame, sign in ((inserted, 1), (deleted, -1)) if frame is not None]
        if not sides or self._has(batch):
            return
        signed = None
        for frame, sign in sides:
            own = frame.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.coalesce("tokens", F.lit(0)) * sign).cast("long").alias("tokens"))
            signed = own if signed is None else signed.unionAll(own)
        change = signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        # One file, so that a commit is there whole or not at all; it has one row per source, language and version.
        change.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "documents", "tokens").coalesce(1).write.mode(
            "append"
        ).parquet(self.path)

    def _changes(self) -> DataFrame:
        """The changes of every batch. Of writers that committed one at the same time, only one counts."""
        written = self.spark.read.schema(_CHANGE_TYPE).parquet(self.path)
        return written.join(written.groupBy("batch").agg(F.min("attempt").alias("attempt")), ["batch", "attempt"])

    def _has(self, batch: str) -> bool:
        return self._exists() and not self._changes().filter(F.col("batch") == batch).isEmpty()

    def _exists(self) -> bool:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)

    def totals(self, batch: str | None = None) -> DataFrame:
        """Per source, language and tokenizer: ``documents`` and ``tokens``; groups without documents are left out.

        With ``batch``, only what that batch changed.
        """
        if not self._exists():
            return self.spark.createDataFrame([], _CHANGE_TYPE).drop("batch", "attempt")
        return (
            self._changes()
            .filter(F.lit(True) if batch is None else F.col("batch") == batch)
            .groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter((F.col("documents") != 0) | (F.col("tokens") != 0))
        )


def corpus_token_totals(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token totals of a corpus, whole and after withdrawing the documents labelled toxic.

    ``loaded_documents`` and ``loaded_tokens`` are those of all documents,
    ``documents`` and ``tokens`` what is left of them, which can be none.

    The documents are counted once. The withdrawal is a second batch of
    changes, which takes the same counts off again. ``vocabulary_path``
    defaults to a byte-pair rank file in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    counted = stored(count_tokens(docs, path), "token-counts")
    toxic = table(spark, folder, "labels").filter("toxic = 1").select("doc_id").distinct()
    totals = TokenTotals(spark, shared_path(spark, "token-totals"))
    totals.commit("load", inserted=counted)
    totals.commit("withdraw-toxic", deleted=counted.join(toxic, "doc_id", "left_semi"))
    loaded, left = totals.totals("load"), totals.totals()
    none = F.lit(0).cast("long")
    both = left.select(*KEYS, "documents", "tokens", none.alias("loaded_documents"), none.alias("loaded_tokens")).unionAll(
        loaded.select(*KEYS, none, none, "documents", "tokens")
    )
    return both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in both.columns if c not in KEYS])
