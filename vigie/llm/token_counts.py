"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is reduced to signed sums, which are added to a store of
additive deltas. Totals are plain sums over the store, so no text is
ever counted again for a change elsewhere. A batch takes effect once,
however often it is sent: its deltas lie in a folder of one attempt, and the
commit table says which attempt counts.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.llm.texts import Texts, map_texts
from vigie.session import path_exists

GROUP = ["source", "lang", "tokenizer"]
#: How a change counts: what was there goes, what is there now comes.
SIGNS = {"insert": (0, 1), "delete": (-1, 0), "revise": (-1, 1)}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space so long that the pattern above could run out of stack on them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _parts(text: str) -> Iterator[str]:
    """A text cut at very long white space; every other part is such white space, and one word to the tokenizer.

    The pattern leaves the last character of white space to what follows, unless the text ends with it."""
    start = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from (text[start:run.start()], text[run.start():end])
        start = end
    yield text[start:]


def count_tokens(documents: DataFrame, ranks_file: str, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys`` and n_tokens of every whole text under a byte-level BPE rank file.

    Null and empty texts have none, repeated rows are counted each, and an empty table gives no rows.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    made: list[tiktoken.Encoding] = []  # for texts, and for white space as one word

    def count(texts: Texts) -> tuple[None, list[pa.Array]]:
        if not made:  # once in a task
            made.extend(tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=shared.value, special_tokens={}) for split in (SPLIT, r"\s+"))
        return None, [pa.array(np.array([sum(len(made[k % 2].encode_ordinary(part)) for k, part in enumerate(_parts(text or ""))) for text in texts], np.int64))]

    return map_texts(documents, keys, "n_tokens long", count)


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Additive deltas of a batch of changes: GROUP, documents, tokens.

    ``changes`` has op (insert, delete or revise), source, lang, tokenizer, tokens, and for deletes and
    revisions old_source, old_lang, old_tokenizer, old_tokens. Null groups are groups of their own, null
    tokens count as 0, and an unknown op is an error.
    """
    known = F.col("op").isin(*SIGNS)
    sign = [F.create_map(*[F.lit(x) for op, signs in SIGNS.items() for x in (op, signs[k])])[F.col("op")] for k in (0, 1)]
    before = F.struct(sign[0].alias("sign"), *[F.col(f"old_{c}").alias(c) for c in [*GROUP, "tokens"]])
    after = F.struct(sign[1].alias("sign"), *GROUP, "tokens")
    checked = changes.withColumn("op", F.when(known, F.col("op")).otherwise(
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("op", F.lit("null"))))))
    return (checked.select(F.explode(F.array(before, after)).alias("c")).select("c.*").where("sign != 0").groupBy(*GROUP)
            .agg(F.sum("sign").cast("bigint").alias("documents"),
                 F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("bigint").alias("tokens")))


def commit_batch(spark: SparkSession, store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch's changes to the store; false if that batch was committed before.

    The last step appends one row to the commit table. If two attempts of a batch both get there,
    only the first by name counts. An empty batch is committed too; equal changes in a batch count each.
    """
    if path_exists(spark, f"{store}/commits") and spark.read.parquet(f"{store}/commits").where(F.col("batch") == batch).head(1):
        return False
    attempt = uuid.uuid4().hex
    signed_deltas(changes).write.parquet(f"{store}/deltas/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of every group with any: GROUP, documents, tokens."""
    commits = spark.read.parquet(f"{store}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    schema = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
    return (spark.read.schema(schema).parquet(f"{store}/deltas").join(commits.select("attempt"), "attempt", "left_semi")
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))
