"""Token counts through a digest cache: a text is encoded once per tokenizer version, however often it occurs."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import portions, saved
from docketflow.session import fresh_work_dir
from docketflow.sources.store import BatchTable

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"

# Letters and numbers below U+0250, where every Unicode version agrees on them.
_L = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
_N = "0-9\xb2\xb3\xb9\xbc-\xbe"
_UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa1-ɏ]")
# The split of byte-level BPE: contractions, words, numbers, symbols, white space.
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^\s{_L}{_N}]+|\s+(?!\S)|\s+")


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does, without added special tokens.

    Byte-level BPE never merges across the pieces of its split, so the count of a text is the sum
    over its pieces, and each distinct piece is encoded once (``most_pieces`` are remembered).
    Texts with special strings or unusual characters, and other tokenizers, are encoded whole.
    """

    def __init__(self, name: str, vocabulary: bytes, most_pieces: int = 400_000):
        self.most_pieces, self.pieces = most_pieces, {}
        if name.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.special = None
            return
        import json

        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(vocabulary.decode("utf-8"))
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: model.encode_batch_fast(texts, add_special_tokens=False)
        config = json.loads(vocabulary)
        split = config.get("pre_tokenizer") or {}
        plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not config.get("normalizer")
                 and config["model"].get("type") == "BPE" and not config["model"].get("dropout"))
        added = [re.escape(x["content"]) for x in config.get("added_tokens", [])]
        self.special = re.compile("|".join([_UNUSUAL.pattern, *added])) if plain else None

    def count(self, texts: list[str]) -> list[int]:
        if self.special is None:
            return [len(x) for x in self.encode(texts)]
        return [len(self.encode([t])[0]) if self.special.search(t) else self._by_piece(t) for t in texts]

    def _by_piece(self, text: str) -> int:
        found = Counter(_PIECES.findall(text))
        new = [p for p in found if p not in self.pieces]
        if len(self.pieces) + len(new) > self.most_pieces:
            self.pieces, new = {}, list(found)
        self.pieces.update(zip(new, map(len, self.encode(new))))
        return sum(n * self.pieces[p] for p, n in found.items())


def count_tokens(docs: DataFrame, tokenizer: str, cache_root: str | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``tokenizer`` is a vocabulary file (``.json`` or ``.model``). ``cache_root`` names a folder that
    keeps counts between runs; without it the run starts an empty cache of its own. Contents are
    looked up by digest and tokenizer version, only distinct misses are encoded, and their counts
    are appended to the cache.

    The only normalisation that never changes a count is applied: a null text counts as empty.
    Repeated rows and ids keep one output row each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        vocabulary = f.read()
    library = "sentencepiece" if tokenizer.endswith(".model") else "tokenizers"
    release = hashlib.sha256(f"{library} {version(library)} ".encode() + vocabulary).hexdigest()
    cache = BatchTable.create(spark, cache_root or fresh_work_dir(spark, "token-cache"),
                              spark.createDataFrame([], CACHE_SCHEMA).schema)

    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("id"), content.alias("text"),
                        F.unhex(F.sha2(content, 256)).alias("digest"))
    keys = saved(texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "token-keys")
    known = (cache.read().where(F.col("tokenizer") == release)
             .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    looked_up = saved(keys.groupBy("digest").agg(F.min("id").alias("id")).join(known, "digest", "left"), "token-lookups")

    misses = looked_up.where("n_tokens is null").select(F.col("digest").alias("d"), F.col("id").alias("i"))
    pending = (texts.join(misses.hint("shuffle_hash"), (F.col("digest") == F.col("d")) & F.col("id").eqNullSafe(F.col("i")))
               .select("digest", "text"))
    shared = spark.sparkContext.broadcast((tokenizer, vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for part in portions(batches, "text"):
            counts = counter.count(part.column("text").to_pylist())
            yield pa.record_batch([part.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    batch = uuid.uuid4().hex
    cache.append(pending.mapInArrow(encode, "digest binary, n_tokens long").dropDuplicates(["digest"])
                 .withColumn("tokenizer", F.lit(release)), batch)
    counted = spark.read.schema(CACHE_SCHEMA).parquet(cache.batch_path(batch)).select("digest", "n_tokens")
    counts = looked_up.where("n_tokens is not null").select("digest", "n_tokens").union(counted)
    return keys.join(counts, "digest").select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")
